"""Language identification with n-gram filters that hold one bit per language.

One table serves all languages: each cell is a bit mask, and an n-gram sets its
language's bit in a few cells. Reading those cells and combining them with AND
gives all languages that contain the n-gram at once (Bloom filters, sliced by
bit). A text's n-grams are counted per language; the counts are corrected for the
share of false positives of each filter, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shelfscope.llm import arrays

CELLS = 1 << 18
PROBES = 3
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def _grams(text: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """4-grams of bytes with everything but letters as space, the text of each, and the texts' range."""
    data, offsets = arrays.text_bytes(pc.utf8_lower(text.cast(pa.large_string())))
    for a, b in arrays.slices(offsets):
        own, at = _LETTERS[data[offsets[a]:offsets[b]]].astype(np.uint32), offsets[a:b + 1] - offsets[a]
        starts = np.flatnonzero(arrays.window_starts(at, 4))
        gram = own[starts] | own[starts + 1] << 8 | own[starts + 2] << 16 | own[starts + 3] << 24
        useful = gram != 0x20202020
        yield gram[useful], np.repeat(np.arange(b - a), np.maximum(np.diff(at) - 3, 0))[useful], a, b


def _cells(gram: np.ndarray) -> Iterator[np.ndarray]:
    h = arrays.mix(gram.astype(np.uint64) + np.uint64(1))
    for i in range(PROBES):
        yield (h >> np.uint64(20 * i)) & np.uint64(CELLS - 1)


class Filters:
    """Bit-sliced filters: a table holds up to 64 languages, and there are as many tables as they need."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        size = next(s for s in (8, 16, 32, 64) if min(len(grams), 64) <= s)
        self.tables = np.zeros((-(-len(grams) // size), CELLS), dtype=f"uint{size}")
        #: for each language, its table and its bit there
        self.places = [divmod(i, size) for i in range(len(grams))]
        for (table, bit), name in zip(self.places, self.languages, strict=True):
            for cell in _cells(grams[name]):
                self.tables[table, cell] |= self.tables.dtype.type(1 << bit)
        filled = [np.mean(self.tables[table] >> bit & 1) for table, bit in self.places]
        self.false_positives = np.array(filled) ** PROBES

    def classify(self, text: pa.Array | pa.ChunkedArray) -> tuple[list[str | None], np.ndarray]:
        """The likeliest language of each text, and its share of the corrected counts."""
        best, score = np.zeros(len(text), dtype=int), np.zeros(len(text))
        for gram, owner, a, b in _grams(text):
            masks = np.bitwise_and.reduce([self.tables[:, c] for c in _cells(gram)])
            total = np.bincount(owner, minlength=b - a)
            counts = np.stack([np.bincount(owner[(masks[table] >> bit & 1).astype(bool)], minlength=b - a)
                               for table, bit in self.places], axis=1)
            fp = self.false_positives
            true = np.maximum((counts - total[:, None] * fp) / (1 - np.minimum(fp, .99)), 0) + 1e-9
            best[a:b] = true.argmax(axis=1)
            score[a:b] = true.max(axis=1) / true.sum(axis=1)
        return [self.languages[i] for i in best], score


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = 2000, min_share: float = 2e-5) -> Filters | None:
    """Filters from ``per_language`` labelled texts of each language, those whose key has the lowest hash.

    An n-gram enters a filter if it makes up at least ``min_share`` of the
    language's n-grams, so a filter holds at most 1 / ``min_share`` of them. Rows
    without a language or key are ignored; None if there are no others.
    """
    labelled = docs.filter(F.col(f"`{lang}`").isNotNull() & F.col(f"`{key}`").isNotNull()) \
        .select(F.col(f"`{lang}`").alias("lang"), F.xxhash64(f"`{key}`").alias("place"),
                F.col(f"`{text}`").alias("text"))
    last = labelled.select("lang", "place", F.pmod("place", F.lit(256)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):  # in parts first, so that one language isn't one task
        lowest = Window.partitionBy(*keys).orderBy("place")
        last = last.withColumn("rank", F.row_number().over(lowest)).filter(F.col("rank") <= per_language)
    last = last.groupBy("lang").agg(F.max("place").alias("last"))
    sample = labelled.join(F.broadcast(last), "lang").filter("place <= last").select("lang", "text")

    def frequent(name: tuple, rows: pa.Table) -> pa.Table:
        grams, counts = np.unique(np.concatenate([g for g, *_ in _grams(rows.column("text"))]), return_counts=True)
        often = grams[counts >= max(2, min_share * counts.sum())]
        return pa.table({"lang": pa.array([name[0].as_py()]), "grams": pa.array([often.tobytes()], pa.binary())})

    found = sample.groupBy("lang").applyInArrow(frequent, "lang string, grams binary").collect()
    return Filters({r.lang: np.frombuffer(r.grams, np.uint32) for r in found}) if found else None


def identify(docs: DataFrame, filters: Filters | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged from the whole text alone.

    ``lang_pred`` is ``und`` and the score 0 where the text is NULL or has no
    letter, and for every text if there are no filters. A text without any known
    n-gram, such as one of under four bytes, gets the first language by name. Input columns of these
    names are replaced; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    at = [f.name for f in kept].index(text)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = batch.column(at).cast(pa.large_string()).fill_null("")
            known = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & (shared.value is not None)
            names, score = shared.value.classify(texts) if shared.value else ([None] * len(texts), known * 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n if k else "und" for n, k in zip(names, known, strict=True)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], names=[*[f.name for f in kept], "lang_pred", "score"])

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(
        batches, StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
