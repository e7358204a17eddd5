"""Language identification in two steps: the language family, then the language.

Linear support vector machines over hashed byte n-grams decide both.  Within a
family, one machine for each pair of languages votes, because closely related
languages differ in other features than families do.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.shared import map_texts, stored

# Language codes of each family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "baltic": ("lt", "lv"),
    "celtic": ("ga", "gd", "cy", "br"),
    "indo-aryan": ("hi", "ur", "bn", "pa", "gu", "mr", "ne", "si", "or", "as"),
    "iranian": ("fa", "ps", "ku", "tg"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "ky", "uz", "tk", "tt"),
    "semitic": ("ar", "he", "am", "mt"),
    "dravidian": ("ta", "te", "kn", "ml"),
    "austronesian": ("id", "ms", "jv", "su", "tl", "mg"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
BUCKET_BITS = 11
# ASCII characters other than letters count as spaces.
FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
ROWS_AT_ONCE = 512


def features(text: str) -> np.ndarray:
    """Damped counts of the text's hashed byte bigrams and trigrams, at unit length."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass").translate(FOLD),
                         np.uint8).astype(np.uint32)
    two = data[:-1] << np.uint32(8) | data[1:]
    three = two[:-1] << np.uint32(8) | data[2:]
    shift = np.uint32(32 - BUCKET_BITS)
    counts = np.bincount((two * np.uint32(2654435761)) >> shift, minlength=1 << BUCKET_BITS)
    counts = counts + np.bincount((three * np.uint32(2246822519)) >> shift, minlength=1 << BUCKET_BITS)
    x = np.sqrt(counts, dtype=np.float32)
    return x / max(np.linalg.norm(x), 1e-9)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def without_letter(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id) of every document whose text is null or has no letter."""
    text = F.col(text_col).cast("string")
    return docs.where(text.isNull() | ~text.rlike(r"\p{L}")).select(F.col(id_col).cast("long").alias("doc_id"))


def _featurise(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            rows = [(label, features(text)) for label, text in
                    zip(part.column(0).to_pylist(), part.column(1).to_pylist()) if has_letter(text)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                {"lang": [r[0] for r in rows], "x": [r[1] for r in rows]}),
                pa.schema([("lang", pa.string()), ("x", pa.list_(pa.float32()))]), preserve_index=False)


def _pairwise(rows: DataFrame, label: str, labels: list[str], iterations: int) -> list[tuple]:
    """One support vector machine for each pair: (first, second, weights, intercept)."""
    out = []
    for a, b in combinations(labels, 2):
        two = rows.where(F.col(label).isin(a, b)).select(
            (F.col(label) == b).cast("double").alias("label"), "features")
        svm = LinearSVC(maxIter=iterations, regParam=1e-4, standardization=False).fit(two)
        out.append((a, b, svm.coefficients.toArray().astype(np.float32), svm.intercept))
    return out


def train(labelled: DataFrame, rows_per_language: int = 1500, iterations: int = 25,
          lang_col: str = "lang", text_col: str = "text") -> dict:
    """Fit the machines on at most about ``rows_per_language`` rows of each language.

    The rows are picked by a hash of their text, so the choice does not depend
    on their order.  Rows with a null language or no letter teach nothing.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"),
                           F.col(text_col).cast("string").alias("text")).where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {"languages": {}, "families": []}
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items()
                           for v in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    x = stored(map_texts(rows.where(draw < share[F.col("lang")]), _featurise, "lang string, x array<float>"),
               "language_features")
    x = x.select("lang", array_to_vector("x").alias("features"))
    known = sorted(r["lang"] for r in x.select("lang").distinct().collect())
    family_of = {lang: FAMILY_OF.get(lang.lower(), lang) for lang in known}
    families = sorted(set(family_of.values()))
    if not known:
        return {"languages": {}, "families": []}
    to_family = F.create_map(*[F.lit(v) for pair in family_of.items() for v in pair])
    return {
        "families": families,
        "between": _pairwise(x.withColumn("family", to_family[F.col("lang")]), "family", families, iterations),
        "languages": {f: [k for k in known if family_of[k] == f] for f in families},
        "within": {f: _pairwise(x, "lang", [k for k in known if family_of[k] == f], iterations)
                   for f in families},
    }


def _vote(x: np.ndarray, labels: list[str], machines: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The label with the most votes for each row, the larger margins breaking ties, and its score."""
    total = np.zeros((len(x), len(labels)))
    for a, b, weights, intercept in machines:
        chance = 1 / (1 + np.exp(-4 * (x @ weights + intercept)))
        total[:, labels.index(b)] += (chance > 0.5) + chance / len(labels)
        total[:, labels.index(a)] += (chance <= 0.5) + (1 - chance) / len(labels)
    best = total.argmax(axis=1)
    score = np.ones(len(x))
    for a, b, weights, intercept in machines:
        chance = 1 / (1 + np.exp(-4 * (x @ weights + intercept)))
        score = np.where(best == labels.index(b), np.minimum(score, chance), score)
        score = np.where(best == labels.index(a), np.minimum(score, 1 - chance), score)
    return best, score


def predict_one_batch(model: dict, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    rows = np.array([i for i, t in enumerate(texts) if has_letter(t)], np.int64)
    if not model["families"] or not len(rows):
        return langs, scores
    x = np.stack([features(texts[i]) for i in rows])
    family, sure = _vote(x, model["families"], model["between"])
    for f, name in enumerate(model["families"]):
        mine = np.flatnonzero(family == f)
        if len(mine):
            members = model["languages"][name]
            best, score = _vote(x[mine], members, model["within"][name])
            langs[rows[mine]] = np.array(members, object)[best]
            scores[rows[mine]] = np.minimum(sure[mine], score)
    return langs, scores


def predict(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text.

    A null text, or one without a letter, has the language ``und`` and score 0;
    so has every text if the model has learned from no rows.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                langs, scores = predict_one_batch(model, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return map_texts(slim, run, "doc_id long, lang_pred string, score double")
