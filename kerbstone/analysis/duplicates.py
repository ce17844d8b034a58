"""Duplicate detection for report ids that refer to the same crash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.measures import row_count
from kerbstone.functions.text import release_tag, report_stem
from kerbstone.operators.components import connected_components
from kerbstone.operators.joins import lookup, salted_lookup
from kerbstone.operators.rows import drop_null_rows
from kerbstone.schema import FINGERPRINT_COLUMNS
from kerbstone.session import materialize


def duplicate_crash_clusters(raw_crash: DataFrame) -> DataFrame:
    """Transitively cluster report ids that share a stem, or a full fingerprint across releases.

    If a fingerprint has at least two release tags, all its ids are connected. Each id therefore
    needs only one edge, to the smallest stem, which keeps the edge count linear in the id count.
    """
    report_id = F.col("report_id")
    fingerprints = drop_null_rows(raw_crash, "report_id", *FINGERPRINT_COLUMNS).select(
        *FINGERPRINT_COLUMNS,
        report_stem(report_id).alias("stem"),
        release_tag(report_id).alias("tag")
    )
    hubs = (
        fingerprints.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.expr("min(stem) AS hub"), F.expr("min(tag) != max(tag) AS spans_releases")
        )
        .where("spans_releases")
    )
    edges = salted_lookup(fingerprints, hubs, FINGERPRINT_COLUMNS, "inner").where(
        "stem != hub"
    )
    return cluster_reports(raw_crash, edges.select("stem", "hub"))


def cluster_reports(reports: DataFrame, stem_edges: DataFrame) -> DataFrame:
    """Cluster report ids with equal or connected stems, using the smallest id as `cluster_id`."""
    ids = drop_null_rows(reports, "report_id").select("report_id").distinct()
    ids = ids.withColumn("node", report_stem(F.col("report_id")))
    with_components = lookup(ids, connected_components(stem_edges), ["node"])
    members = materialize(
        with_components.selectExpr(
            "report_id", "coalesce(component, node) AS component"
        )
    )
    clusters = (
        members.groupBy("component")
        .agg(F.min("report_id").alias("cluster_id"), row_count("cluster_size"))
        .where("cluster_size > 1")
    )
    return salted_lookup(members, clusters, ["component"], "inner").drop("component")
