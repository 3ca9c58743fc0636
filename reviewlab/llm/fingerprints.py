"""Document fingerprints from rare enough words (I-Match), and their likeness to edited texts.

Words whose inverse document frequency lies in a band are kept. Each part of the
fingerprint is the hash of the kept words that one random subset of the lexicon holds. The
subsets are nested, each half the size of the one before: a text uses the smallest that
still holds a word of it, so short and long texts alike have parts that survive an edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.llm.text_hashing import (WORD_CHARS, mix, seeds, small_batches, text_buffers,
                                        word_hashes)
from reviewlab.sources.staging import stage_table

PARTS = 64
LEXICON_BITS = 18
MIN_IDF, MAX_IDF = 3.0, 30.0
MAX_STRETCHES, STRETCH_DOCS = 65_536, 500

_FACTORS = (seeds(PARTS, salt=9) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = seeds(PARTS, salt=10).astype(np.uint32)


def _entry(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)


@dataclass
class Lexicon:
    """Which words to keep, by hash entry. Its size is fixed; words that share an entry
    share their document frequency, which only ever makes a word look more frequent."""

    kept: np.ndarray

    def fingerprints(self, column: pa.Array) -> np.ndarray:
        """One row of ``PARTS`` 16-bit hashes per text.

        A text without words in the band uses all its words. Texts without words all
        have the same fingerprint.
        """
        words, first = word_hashes(*text_buffers(column), WORD_CHARS)
        result = np.zeros((len(column), PARTS), np.uint16)
        for i in range(len(column)):
            terms = np.unique(words[first[i]:first[i + 1]])
            chosen = terms[self.kept[_entry(terms)]]
            terms = chosen if len(chosen) else terms
            lowest, total = np.full(PARTS, 0xFFFFFFFF, np.uint32), np.zeros(PARTS, np.uint64)
            blocks = [terms[j:j + 4096] for j in range(0, len(terms), 4096)]
            ranks = [(b >> np.uint64(32)).astype(np.uint32)[:, None] * _FACTORS + _OFFSETS
                     for b in blocks]
            for rank in ranks:
                np.minimum(lowest, rank.min(axis=0), out=lowest)
            # The smallest subset that holds the lowest rank: all ranks below a power of two.
            limit = np.exp2(np.ceil(np.log2(lowest.astype(np.float64) + 1)))
            for block, rank in zip(blocks, ranks):
                total += np.where(rank < limit, mix(block)[:, None], np.uint64(0)).sum(
                    axis=0, dtype=np.uint64)
            result[i] = (mix(total) >> np.uint64(48)).astype(np.uint16)
        return result


def build_lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> Lexicon:
    """Document frequencies of all words of ``docs.text``, and the entries within the band."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(1 << LEXICON_BITS, np.int64), 0
        for batch in small_batches(batches):
            words, first = word_hashes(*text_buffers(batch.column("text")), WORD_CHARS)
            entries = _entry(words)
            texts += batch.num_rows
            owners = np.repeat(np.arange(batch.num_rows), np.diff(first))
            distinct = np.unique((owners << LEXICON_BITS) | entries)
            found += np.bincount(distinct & ((1 << LEXICON_BITS) - 1), minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(found[used], texts))],
                              ["entry", "n"])

    counts = (docs.select("text").mapInArrow(count, "entry long, n long")
              .groupBy("entry").agg(F.sum("n").alias("n")).toArrow())  # at most 2**LEXICON_BITS rows
    entry, n = counts.column("entry").to_numpy(), counts.column("n").to_numpy()
    total = max(1, int(n[entry < 0].sum()))
    idf = np.full(1 << LEXICON_BITS, np.log(total))
    idf[entry[entry >= 0]] = np.log(total / n[entry >= 0])
    return Lexicon((idf >= min_idf) & (idf <= max_idf))


def _with_follower(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents in stretches of falling doc_id, each closed by the first of the next stretch.

    Stretches hold about as many documents each, however their ids are spread. The last stretch is closed by the very first document. Columns: stretch, closing, doc_id, text.
    """
    n = docs.count()
    if not n:
        return docs.select(F.lit(0).alias("stretch"), F.lit(False).alias("closing"), "doc_id", "text")
    stretches = min(MAX_STRETCHES, n // STRETCH_DOCS + 1)
    shares = F.lit(np.arange(1, stretches + 1) / stretches)
    cuts = np.unique(docs.agg(F.percentile_approx("doc_id", shares, 10 * stretches)).first()[0])

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(len(cuts) - np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)), pa.int64())

    stretch = F.arrow_udf(place, "long")(F.col("doc_id"))
    heads = docs.groupBy(stretch.alias("stretch")).agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("stretch")  # over one row for each stretch, MAX_STRETCHES at most
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    closes = heads.select("doc_id", F.coalesce(F.lag("stretch").over(order),
                                               F.last("stretch").over(whole)).alias("closes"))
    closes = stage_table(spark, closes, "stretch-heads")
    placed = docs.join(F.broadcast(closes), "doc_id", "left").select(
        "doc_id", "text", F.posexplode(F.filter(F.array(stretch, "closes"), lambda x: x.isNotNull()))
        .alias("closing", "stretch"))
    return placed.select("stretch", (F.col("closing") > 0).alias("closing"), "doc_id", "text")


def edited_text(text: str, other: str) -> str:
    """The text with its last third replaced by as much of the start of another."""
    n = len(text) // 3
    return text[:len(text) - n] + other[:n]


def compare_fingerprints(spark: SparkSession, docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them.

    The edit replaces the last third of the text (in code points) by the beginning of the next
    document in falling order of doc_id; the first one follows the last. Columns: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited and near_next:
    the share of equal parts with the edited text and with the next document. Null is
    empty; other columns are ignored; doc_id is taken as unique and not null.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in small_batches(batches):
            rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch])
            rows = rows.combine_chunks().to_batches()[0]
            waiting = rows.slice(rows.num_rows - 1)
            ids, closing = rows.column("doc_id").to_pylist(), rows.column("closing").to_pylist()
            texts = [text or "" for text in rows.column("text").to_pylist()]
            edited = [edited_text(a, b) for a, b in zip(texts, texts[1:])]
            own = lexicon.fingerprints(rows.column("text"))
            changed = lexicon.fingerprints(pa.array(edited, pa.large_string()))
            found = [(ids[i], len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(),
                      own[i].astype(">u2").tobytes().hex(), changed[i].astype(">u2").tobytes().hex(),
                      float((own[i] == changed[i]).mean()), float((own[i] == own[i + 1]).mean()))
                     for i in range(len(edited)) if not closing[i]]
            yield pa.RecordBatch.from_pylist([dict(zip(result.names, row)) for row in found],
                                             schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                        ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (_with_follower(spark, docs).repartition("stretch")
            .sortWithinPartitions("stretch", "closing", F.desc("doc_id"))
            .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
