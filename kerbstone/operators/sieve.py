"""Bloom filter that prunes most non-matching rows before a join shuffles them."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.session import materialize

_FILTER_BITS_PER_KEY = 32
_PAGE_BITS = 64 * 64
# Caps the filter at 8 MB. Additional keys only raise the false positive rate.
_MAX_PAGES = 16_384


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter stored in pages of 64 words. Key matching is null-safe."""

    key: str
    page_count: int
    pages: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Build a Bloom filter from the `key` column of `df`."""
        page_count = min(
            math.ceil((df.count() + 1) * _FILTER_BITS_PER_KEY / _PAGE_BITS), _MAX_PAGES
        )
        page, word, bit = _bit_address(key, page_count)
        pages = (
            df.selectExpr(
                f"{page} AS page", f"{word} AS word", f"shiftleft(1L, {bit}) AS bit"
            )
            .groupBy("page", "word")
            .agg(F.expr("bit_or(bit) AS bits"))
            .groupBy("page")
            .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
            .selectExpr(
                "page AS `sieve-page`",
                "transform(sequence(0, 63), word -> zeroifnull(words[word])) AS `sieve-words`",
            )
        )
        return cls(key, page_count, materialize(pages))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches, without a shuffle."""
        page, word, bit = _bit_address(self.key, self.page_count)
        is_set = F.expr(
            f"{page} = `sieve-page` AND getbit(`sieve-words`[{word}], {bit}) = 1"
        )
        pages = F.broadcast(self.pages)
        return rows.join(pages, is_set, "left_semi"), rows.join(
            pages, is_set, "left_anti"
        )


def _bit_address(key: str, page_count: int) -> tuple[str, str, str]:
    key_hash = f"xxhash64(`{key}`)"
    return (
        f"pmod({key_hash} >> 12, {page_count})",
        f"int(({key_hash} >> 6) & 63)",
        f"int({key_hash} & 63)",
    )
