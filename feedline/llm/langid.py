"""Language of texts by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters
in order.  A text's own list is compared with every profile: each n-gram
costs as many points as it is out of place, and the most if the profile
lacks it.  The language with the fewest points wins.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.batches import blocks
from feedline.llm.tables import stored

PROFILE = 300
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Lower-cased code point of every letter and combining mark, such as a vowel sign; 0 for all other characters."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
        elif unicodedata.category(char)[0] == "M":
            table[code] = code
    return table


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, most frequent first, and their counts.

    An n-gram holds up to three code points of 21 bits.  Whatever stands
    between words counts as one space.
    """
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    if len(codes) < 2:
        return codes[:0], np.zeros(0, np.int64)
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    found, counts = np.unique(np.concatenate([codes[codes != 0], two, three]), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    found, counts = found[order], counts[order]
    if not any(chr(code).isalpha() for code in found[found < 1 << 21].tolist()):  # marks alone are no text
        return found[:0], counts[:0]
    return found, counts


def profiles(examples: DataFrame, lang: str, text: str) -> dict[str, np.ndarray]:
    """The most frequent n-grams of every language among ``examples``, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            texts: dict[str, list[str]] = {}
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(name, []).append(value or "")
            for name, some in texts.items():
                grams, counts = ngrams(" ".join(some))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                )

    counted = examples.select(lang, text).mapInArrow(count, "lang string, gram bigint, n bigint")
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(first))
    rows = top.where(F.col("rank") <= PROFILE).orderBy("lang", "rank").select("lang", "gram").collect()
    out: dict[str, list[int]] = {}
    for name, gram in rows:
        out.setdefault(name, []).append(gram)
    return {name: np.array(grams, np.int64).view(np.uint64) for name, grams in out.items()}


def out_of_place(grams: np.ndarray, profile: np.ndarray) -> float:
    """Mean distance between the places of ``grams`` in both lists, from 0 (same order) to 1 (none in common)."""
    order = np.argsort(profile)
    at = np.minimum(np.searchsorted(profile, grams, sorter=order), len(profile) - 1)
    place = order[at]
    away = np.where(profile[place] == grams, np.abs(place - np.arange(len(grams))), PROFILE)
    return float(np.minimum(away, PROFILE).mean()) / PROFILE


def training_rows(docs: DataFrame, doc_id: str, lang: str, text: str, allowed: Column, per_language: int) -> DataFrame:
    """``lang`` and ``text`` of about ``per_language`` documents of every language, the same ones on every run.

    The ids' hashes decide, so a language with many documents needs no sorting.
    """
    known = docs.where(allowed & F.col(lang).isNotNull()).select(doc_id, F.col(lang).alias("_name"), text)
    counts = stored(known.groupBy("_name").count().withColumnsRenamed({"_name": "_counted", "count": "_count"}), "languages")
    place = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / float(1 << 30)
    some = known.join(counts, F.col("_name") == F.col("_counted")).where(place * F.col("_count") < per_language)
    return some.select(F.col("_name").alias("lang"), F.col(text).alias("text"))


def languages(
    docs: DataFrame, allowed: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 2000
) -> DataFrame:
    """``docs`` with ``_lang``: the predicted ``lang`` and its ``score`` from 0 to 1.

    Profiles come from about ``per_language`` documents of each non-NULL
    ``lang`` among the ``allowed`` rows.  Predictions use the whole text and
    nothing else.  Texts that are NULL or have no letter are ``und`` with
    score 0, as is everything if there is nothing to learn from.
    """
    known = profiles(training_rows(docs, doc_id, lang, text, allowed, per_language), "lang", "text")

    def best(value: str | None) -> tuple[str, float]:
        grams = ngrams(value or "")[0][:PROFILE]
        if not len(grams) or not known:
            return UNKNOWN, 0.0
        far, name = min((out_of_place(grams, p), n) for n, p in known.items())
        return name, 1.0 - far

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("_lang", predict(F.col(text)))
