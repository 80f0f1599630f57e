"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm.corpus import drop_null_ids, select_texts
from tollbook.operators.ranking import top_per_group

SAMPLE_DOCS = 400
EXCERPT_CHARS = 500
MAX_LANGUAGES = 256
MIN_MARGIN = 0.02

# Compress in independent chunks, as back-references within a long text would soon outweigh the dictionary.
_CHUNK_BYTES = 2048
# Without compressible padding, a short chunk is stored uncompressed and has the same size for every language.
_PADDING = bytes(32)
_LETTER = r"\p{L}"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "margin": pa.float64()})
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which are common to all languages."""
    return b" ".join(text.lower().encode().translate(_TO_SPACES).split()) + b" "


def fit_dictionaries(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, excerpt_chars: int = EXCERPT_CHARS
) -> dict[str, bytes]:
    """Build a raw-content dictionary per non-null ``lang``, most frequent first, ignoring texts without letters.

    Each dictionary concatenates the middle ``excerpt_chars`` characters of up to ``sample_docs`` documents,
    sampled by hash. These two limits and ``MAX_LANGUAGES`` bound the data collected to the driver.
    """
    labelled = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER))
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more labels than the {MAX_LANGUAGES} languages that a model can hold"
        )
    # Prefilter to reduce the shuffle: a language's smallest hashes almost certainly lie in this fraction of the range.
    fractions = [
        F.when(F.col("lang") == lang, (1.25 * sample_docs + 20) / count)
        for lang, count in lang_counts
    ]
    candidates = labelled.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.coalesce(*fractions, F.lit(0))
    )
    excerpt_start = F.greatest(F.lit(0), F.length("text") - excerpt_chars) / 2 + 1
    excerpts = candidates.withColumn(
        "text", F.substring("text", excerpt_start.cast("int"), F.lit(excerpt_chars))
    )
    sample = top_per_group(
        excerpts, ["lang"], [F.xxhash64("doc_id"), "text"], sample_docs
    )
    excerpts_by_lang: dict[str, list[bytes]] = {row.lang: [] for row in lang_counts}
    for _, lang, text in sorted(sample.select("position", "lang", "text").collect()):
        excerpts_by_lang[lang].append(_normalise_text(text))
    return {
        lang: b"".join(dict.fromkeys(parts))
        for lang, parts in excerpts_by_lang.items()
        if parts
    }


class CompressionClassifier:
    """Classifies text by comparing its compressed size under each language's dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._letter = regex.compile(_LETTER)
        self._packers = {}
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            window_log=19,
            hash_log=17,
            chain_log=18,
            search_log=1,
            min_match=4,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._packers[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest compressed size and its relative margin over the runner-up."""
        if not (text and self._packers and self._letter.search(text)):
            return "und", 0.0
        data = _normalise_text(text)
        chunks = [
            data[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        sizes = {
            lang: sum(len(compressor.compress(chunk)) for chunk in chunks)
            for lang, compressor in self._packers.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        return best_lang, (
            1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
        )


def _predict_language(spark: SparkSession, dictionaries: Mapping[str, bytes]) -> Column:
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("lang_pred string, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CompressionClassifier(broadcast_dictionaries.value)
        for batch in batches:
            yield pa.array(
                [classifier.classify(text.as_py()) for text in batch], _PREDICTION_TYPE
            )

    return classify("text")


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``margin`` (0 to 1) and an ``accepted`` flag.

    Only the words of the text are used. A prediction is rejected if its margin over the runner-up is below
    ``min_margin``. Ties go to the earlier dictionary, with margin 0. If the text is null or has no letters,
    or there are no dictionaries, the prediction is ``und`` with margin 0 and is rejected.
    """
    predictions = select_texts(docs).select(
        "doc_id", _predict_language(docs.sparkSession, dictionaries).alias("guess")
    )
    return predictions.select(
        "doc_id", "guess.*", _is_accepted(F.col("guess"), min_margin).alias("accepted")
    )


def _is_accepted(prediction: Column, min_margin: float) -> Column:
    return (
        prediction["margin"] >= min_margin
        if min_margin > 0
        else prediction["margin"] > 0
    )


def filter_by_language_confidence(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Keep documents accepted by :func:`identify_languages`, preserving the input schema and avoiding a shuffle."""
    return drop_null_ids(docs).filter(
        _is_accepted(_predict_language(docs.sparkSession, dictionaries), min_margin)
    )
