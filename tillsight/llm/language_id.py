"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of sample text. A document is compressed with each dictionary and
assigned the language with the smallest output. The margin over the runner-up is the confidence score.
"""

import math
import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from tillsight.functions import prevent_inlining
from tillsight.llm.batches import limit_arrow_batch_size
from tillsight.llm.frames import text_or_empty, with_struct_fields
from tillsight.llm.tables import read_documents

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Digits and punctuation carry little language signal, and they break up the dictionary matches that do.
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
# Compress long texts in chunks. Otherwise matches within the text itself would soon outweigh dictionary matches.
_PIECE_BYTES = 4096
# The fast level is enough for nearly every text. The slow level also finds short matches and is used for low margins.
_FAST_LEVEL = 3
_THOROUGH_LEVEL = 16
_CLEAR_MARGIN = 0.08
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_docs: int = 800,
    excerpt_chars: int = 192,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from the middle excerpts of up to ``sample_docs`` documents.

    At most ``sample_docs * excerpt_chars`` characters are collected per language. Texts with no letters are skipped.
    """
    excerpt_offset = greatest(floor((length("text") - excerpt_chars) / 2), lit(0)).cast(
        "int"
    )
    excerpts = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        make_valid_utf8(substring("text", excerpt_offset + 1, excerpt_chars)).alias(
            "excerpt"
        ),
    )
    # Salt the window's partition key so that no single task receives all of a language's candidates.
    num_salts = math.isqrt(sample_docs)
    rank = row_number().over(
        Window.partitionBy("lang", pmod("draw", lit(num_salts))).orderBy(
            "draw", "excerpt"
        )
    )
    samples: dict[str, set[bytes]] = {}
    for row in (
        excerpts.withColumn("place", rank)
        .filter(col("place") <= sample_docs // num_salts)
        .collect()
    ):
        samples.setdefault(row.lang, set()).add(_normalise(row.excerpt))
    return {lang: b" ".join(sorted(sample)) for lang, sample in samples.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

    ``score`` is the best language's relative reduction in compressed size over the runner-up, from 0 to 1; a single
    language is compared with a blank dictionary. Ties go to the first language in code point order. A document is
    ``rejected`` if its score is below ``min_margin``. If the text has no letters or there are no dictionaries, the
    language is ``und``, the score is 0 and the document is rejected. All rows and columns are preserved, except that
    existing columns with those three names are overwritten.
    """
    return with_struct_fields(
        docs,
        prevent_inlining(
            _predict_language(docs.sparkSession, dictionaries, min_margin)
        ),
    )


def filter_identified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the documents that ``identify_languages`` doesn't reject, unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    limit_arrow_batch_size(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value)
        for texts in batches:
            predictions = map(classifier.choose, texts.to_pylist())
            rows = [
                (*pred, pred[1] < min_margin) if pred else (UNDETERMINED, 0.0, True)
                for pred in predictions
            ]
            yield pa.array(rows, _PREDICTION_TYPE)

    return predict(make_valid_utf8(text_or_empty()))


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._dictionaries = dictionaries
        self._compressors: dict[tuple[str | None, int], zstandard.ZstdCompressor] = {}

    def choose(self, text: str) -> tuple[str, float] | None:
        """Return the best language and its margin, or None if there are no dictionaries or the text has no letters."""
        if not self._dictionaries or not any(map(str.isalpha, text)):
            return None
        content = _normalise(text)
        lang, margin = self._contest(content, _FAST_LEVEL)
        return (
            (lang, margin)
            if margin >= _CLEAR_MARGIN
            else self._contest(content, _THOROUGH_LEVEL)
        )

    def _contest(self, content: bytes, level: int) -> tuple[str, float]:
        (best_size, best_lang), *others = sorted(
            (self._size(content, lang, level), lang) for lang in self._dictionaries
        )
        runner_up_size = others[0][0] if others else self._size(content, None, level)
        return best_lang, max(0.0, 1 - best_size / runner_up_size)

    def _size(self, content: bytes, lang: str | None, level: int) -> int:
        if (lang, level) not in self._compressors:
            # Compression parameters depend on dictionary size, so the blank dictionary matches the longest one.
            blank_dict = bytes(max(map(len, self._dictionaries.values())))
            zstd_dict = zstandard.ZstdCompressionDict(
                self._dictionaries.get(lang, blank_dict), zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(level=level)
            self._compressors[lang, level] = zstandard.ZstdCompressor(
                level=level, dict_data=zstd_dict
            )
        compress = self._compressors[lang, level].compress
        return sum(
            len(compress(content[offset : offset + _PIECE_BYTES]))
            for offset in range(0, len(content), _PIECE_BYTES)
        )


def _normalise(text: str) -> bytes:
    return (
        text.lower()
        .encode()
        .replace(b"\n", b" ")
        .translate(None, _IGNORED_BYTES)
        .replace(b"  ", b" ")
    )


def query_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from dictionary fitting to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs, fit_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
