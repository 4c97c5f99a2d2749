"""Exact duplicates by two-pass Bloom filtering, in built-in functions only.

The first pass adds every text's hash to a Bloom filter and keeps the bits that were set more than
once. The second tests each row against those bits. A row that misses one is certainly unique and
passes straight through; only the others are shuffled and compared by their SHA-256 digests.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.llm.frames import nest_columns, store, text_digest, unnest_columns
from patronscope.operators.joins import skew_join

_WORD_BITS = 64


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A blocked Bloom filter: each hash sets ``n_bits`` bits of one 64-bit word.

    The filter has ``bits_per_row`` bits for each row and stays distributed. Its repeated bits are
    folded into at most ``max_words`` words, which bounds the broadcast. A fold that is too small
    for the corpus sends more rows through the shuffle, but never changes the result.
    """

    bits_per_row: int = 32
    n_bits: int = 3
    max_words: int = 2**22

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``digest`` may be repeated, and those whose digest certainly is not."""
        n_words = max(1, math.ceil(rows.count() * self.bits_per_row / _WORD_BITS))
        word = F.pmod(F.xxhash64("digest"), n_words)
        mask = self._mask()
        repeats = F.broadcast(store(self._repeated_bits(rows, word, mask)))
        tested = rows.join(repeats, word % self.max_words == F.col("word"), "left")
        suspect = F.col("repeated").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            tested.filter(side).select(rows.columns) for side in (suspect, ~suspect)
        )

    def _mask(self) -> Column:
        bits = [
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash("digest", F.lit(index))
            )
            for index in range(self.n_bits)
        ]
        return reduce(Column.bitwiseOR, bits)

    def _repeated_bits(self, rows: DataFrame, word: Column, mask: Column) -> DataFrame:
        """Per word, at least the bits that two rows set; each task merges its own rows first.

        Bits that are in the OR but not in the XOR were set an even number of times. If they don't
        account for every surplus hit, some bit was set three times or more, and all of the word's
        bits count as repeated.
        """
        words = rows.groupBy(word.alias("word")).agg(
            F.bit_or(mask).alias("seen"),
            F.bit_xor(mask).alias("odd"),
            F.sum(F.bit_count(mask)).alias("hits"),
        )
        even = F.col("seen").bitwiseXOR(F.col("odd"))
        surplus = F.col("hits") - F.bit_count("seen")
        repeated = F.when(surplus == F.bit_count(even), even).otherwise(F.col("seen"))
        return (
            words.filter(surplus > 0)
            .groupBy((F.col("word") % self.max_words).alias("word"))
            .agg(F.bit_or(repeated).alias("repeated"))
        )


def find_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repeats: DuplicateBloomFilter = DuplicateBloomFilter(),
) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; null equals empty. Of equal texts the one with the
    largest id stays, and a null id is the smallest. A repeated row counts in ``group_size`` each
    time, and all its repeats get the same answer. The texts are read once.
    """
    rows = store(
        docs.select(id_column, text_digest(text_column)).toDF("doc_id", "digest")
    )
    suspects, unique = repeats.split(rows)
    groups = store(
        suspects.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("n_rows")
        )
    )
    grouped = skew_join(
        suspects, groups, groups.select("digest", "n_rows"), spread_by="doc_id"
    )
    alone = unique.withColumns({"keep_id": F.col("doc_id"), "n_rows": F.lit(1)})
    return grouped.unionByName(alone).select(
        "doc_id",
        "keep_id",
        F.col("n_rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repeats: DuplicateBloomFilter = DuplicateBloomFilter(),
) -> DataFrame:
    """The whole rows that ``find_duplicates`` keeps: exactly one per text, also if rows repeat."""
    rows = nest_columns(docs, id=F.col(id_column), digest=text_digest(text_column))
    suspects, unique = repeats.split(rows)
    winners = suspects.groupBy("digest").agg(
        F.max_by("row", F.struct("id")).alias("row")
    )
    return unnest_columns(winners.select("row").union(unique.select("row")))
