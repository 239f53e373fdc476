"""Spelling variants: rare words that differ by one letter from a much more common one.

Two words one edit apart are found without comparing all pairs. The shorter one
(or either, if they are equally long) is cut into two disjoint chunks; the edit
can touch only one of them, so the other stands whole among the positional grams
of the longer word, moved by one place at most. The half with the edit is cut
again in the same way, so that three quarters of the letters must agree before
two words meet. Every meeting is then checked by edit distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import ASCII_LOWER, read_table, text_slices, whole_text
from churnlens.sources.sinks import materialize

#: Fewest code points of a word.
SHORTEST = 7

#: One letter in UTF-8: A-Z are lower-cased before, U+00C0 to U+00FF take two bytes.
_LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"

#: A task passes its counts on when it holds so many words.
_HELD_WORDS = 400_000


def misspelt(word: bytes, digest: int) -> bytes:
    """The word without the letter that the digest picks."""
    letters = word.decode()
    at = digest % len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def count_words(docs: DataFrame, shortest: int = SHORTEST, misspell_every: int | None = None) -> DataFrame:
    """``word`` and ``n`` of all words in ``doc_id`` and ``text`` with at least ``shortest`` letters.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased. NULL
    and empty texts have none. With ``misspell_every``, a word loses a letter in
    those documents where the crc32 of ``<doc_id>:<word>`` is a multiple of it,
    which plants variants that are known; a NULL id then counts as empty.
    """
    find = re.compile(_LETTER + rb"{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = defaultdict(int)

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()).cast(pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"]
            )
            held.clear()
            return out

        for rows, texts in text_slices(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                own = Counter(find.findall(text.translate(ASCII_LOWER)))
                if misspell_every:
                    start = crc32(f"{doc_id or ''}:".encode())
                    for word in [w for w in own if not crc32(w, start) % misspell_every]:
                        short = misspelt(word, crc32(word, start))
                        times = own.pop(word)
                        if len(short.decode()) >= shortest:
                            held[short] += times
                for word, times in own.items():
                    held[word] += times
            if len(held) >= _HELD_WORDS:
                yield flush()
        yield flush()

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _kept_parts(length: Column, longer: int) -> Column:
    """Keys of a word for meeting words of ``length`` letters, itself having ``longer`` more.

    Halving the other word twice gives four quarters; each key leaves one of
    them out, with the letter that may be added there.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    word = F.col("word")
    return F.array(
        *[
            F.xxhash64(length, F.lit(k), word.substr(F.lit(1), cuts[k].cast("int")), word.substr((cuts[k + 1] + longer + 1).cast("int"), length.cast("int")))
            for k in range(4)
        ]
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: all ordered pairs that are one added, dropped or replaced letter apart.

    ``words`` has distinct words of at least four letters with their counts.
    """
    own = F.length("word")
    chunks = words.select("word", "n", F.explode(_kept_parts(own, 0)).alias("part"))
    longer = words.select("word", "n", F.explode(_kept_parts(own - 1, 1)).alias("part"))
    grams = chunks.union(longer).withColumnsRenamed({"word": "near", "n": "near_n"})
    # Equally long words meet from both sides; keep one.
    once = (F.length("near") > F.length("word")) | (F.col("word") < F.col("near"))
    met = chunks.join(grams, "part").where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    return pairs.select(
        F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")
    ).select("p.*")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The common form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, else NULL.
    ``root`` follows forms to the last one and is the word itself if it has none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best")
    )
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n"),
        ),
        "spellings",
    )
    # Counts grow by the ratio with each form, which bounds the way to the last one; each join doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most, ratio), 1))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among all words of ``documents`` that occur twice or more, one in 31 of them misspelt on purpose."""
    words = count_words(read_table(spark, data_dir, "documents"), misspell_every=31).where("n >= 2")
    return group_variants(materialize(words, "words"))
