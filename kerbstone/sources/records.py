"""Assemble CSV lines into records whose quoted fields may contain newlines.

Whether a line starts inside quotes depends on all preceding lines, so Spark's built-in reader uses
a single task per multiline file. This module evaluates every block for both initial quote states.
One summary row per block then resolves its actual initial state and its record offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.csv import ends_in_quotes
from kerbstone.session import materialize

_BLOCK_KEY = ["file_path", "piece", "block"]
_RUNNING_LINE_WINDOW = (
    "OVER (PARTITION BY file_path, piece, block ORDER BY row ROWS UNBOUNDED PRECEDING)"
)
_RUNNING_BLOCK_WINDOW = "OVER (PARTITION BY file_path ORDER BY piece, block)"
# 0 = outside quotes, 1 = inside quotes.
_QUOTE_STATES = (0, 1)


def assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the records after each file's header, each with the `line_id` of its first line.

    `line_id` is a struct of `piece`, `block` and `row`. An unclosed quote does not merge lines, so
    only the line containing it is malformed.
    """
    text = F.col("line_text")
    text_by_state = {0: text, 1: F.concat(F.lit('"'), text)}
    transitions = {
        f"from{state}": ends_in_quotes(text_by_state[state]).cast("int")
        for state in _QUOTE_STATES
    }
    line_states_df = materialize(
        _propagate_quote_state(
            lines_df.select("*", "line_id.*").withColumns(transitions),
            _RUNNING_LINE_WINDOW,
        ).selectExpr(
            "*",
            *(
                f"sum(1 - after{s}) {_RUNNING_LINE_WINDOW} - 1 + after{s} AS ended{s}"
                for s in _QUOTE_STATES
            ),
        )
    )
    blocks_df = line_states_df.groupBy(_BLOCK_KEY).agg(
        *(
            F.expr(f"max_by(after{state}, row) AS from{state}")
            for state in _QUOTE_STATES
        ),
        *(F.expr(f"sum(1 - after{state}) AS ends{state}") for state in _QUOTE_STATES),
    )
    # Materializing gives Spark the blocks' size, so it can broadcast them and not shuffle the lines.
    block_states_df = materialize(
        _propagate_quote_state(blocks_df, _RUNNING_BLOCK_WINDOW)
        .withColumn("inside", F.expr(f"lag(after0, 1, 0) {_RUNNING_BLOCK_WINDOW} = 1"))
        .withColumn("ends", F.expr("if(inside, ends1, ends0)"))
        .selectExpr(
            *(*_BLOCK_KEY, "inside"),
            f"sum(ends) {_RUNNING_BLOCK_WINDOW} - ends AS records_before",
            "sum(ends) OVER (PARTITION BY file_path) AS records",
        )
    )
    return (
        line_states_df.join(block_states_df, _BLOCK_KEY)
        .withColumn("record", F.expr("records_before + if(inside, ended1, ended0)"))
        .where("record > 0")
        .groupBy(
            "file_path",
            "record",
            F.expr("if(record = records, line_id, NULL) AS unclosed"),
        )
        .agg(F.expr("sort_array(collect_list(struct(line_id, line_text))) AS parts"))
        .selectExpr(
            "file_path",
            "parts[0].line_id AS line_id",
            r"array_join(parts.line_text, '\n') AS line_text",
        )
    )


def _propagate_quote_state(transitions_df: DataFrame, over_clause: str) -> DataFrame:
    """Add `after0` and `after1`, the running quote state for each initial state.

    Each transition (`from0`, `from1`) preserves, toggles or resets the state to a constant, so the
    result depends only on the last reset and the number of toggles since.
    """
    last_reset_sql = f"last(if(from0 = from1, from0 + swaps, NULL), true) {over_clause}"
    return (
        transitions_df.withColumn(
            "swaps", F.expr(f"count_if(from0 > from1) {over_clause}")
        )
        .withColumn("fixed", F.expr(last_reset_sql))
        .selectExpr(
            "*",
            *(f"(coalesce(fixed, {s}) + swaps) % 2 AS after{s}" for s in _QUOTE_STATES),
        )
    )
