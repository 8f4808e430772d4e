"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is
compressed with each dictionary and assigned the language with the smallest output. The prediction
is rejected if the runner-up is too close, which indicates text that is multilingual, too short to
classify, or in a language missing from the training data.
"""

import math
import unicodedata
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import slice_by_size, strings
from touchline.llm.hashing import code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Repetitive text would compress against itself instead of the dictionary, so texts are compressed
# in chunks of this many words, with words deduplicated within each chunk.
_CHUNK_WORDS = 1000
# Zstandard skips match finding in the last bytes of a block, and stores a block uncompressed unless
# the savings are large enough. Trailing padding makes the savings measurable even for one word.
_PADDING = bytes(32)
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LM" for code in range(0x40000)]
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def train_dictionaries(
    labelled: DataFrame, sample_documents: int = 1000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Train a dictionary for each `lang` from at most `sample_documents` distinct texts.

    Sampling is based on a hash of the text, so duplicates count once and ids have no effect. Rows
    with a null `lang` or `text` are ignored, and a language with no words gets no dictionary. The
    result size is bounded by `MAX_LANGUAGES` times `dictionary_bytes`. Exceeding `MAX_LANGUAGES`
    raises a ValueError.
    """
    sample = _sample_per_language(
        labelled.select("lang", "text").dropna(), sample_documents
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    by_frequency = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.length("word"), "word"
    )
    ranked = counts.withColumn(
        "depth", F.sum(F.octet_length("word") + 1).over(by_frequency)
    )
    # Put the most frequent words last, where match offsets are shortest.
    entries = F.sort_array(F.collect_list(F.struct("depth", "word")), asc=False)["word"]
    vocabularies = (
        ranked.filter(F.col("depth") < dictionary_bytes).groupBy("lang").agg(entries)
    )
    return {
        lang: " ".join(["", *words, ""]).encode()
        for lang, words in vocabularies.collect()
    }


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the lowest-hash texts per language, shuffling only about twice the sample size."""
    text_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct(text_hash))
    counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return labelled
    thresholds = [
        math.ceil(min(2 * sample_size / count, 1) * (1 << 62)) for _, count in counts
    ]
    threshold_by_lang = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]), F.lit(thresholds)
    )
    candidates = labelled.filter(
        text_hash <= threshold_by_lang[F.col("lang")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(text_hash))
    return candidates.withColumn("place", row_number).filter(
        F.col("place") <= sample_size
    )


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, based only on each row's full `text`.

    `score` is the margin: the relative reduction in compressed size compared with the runner-up.
    Ties are broken by language name and score 0. A single language is compared with a no-dictionary
    baseline. A row is `rejected` if its score is below `min_margin`, in which case `lang_pred` is
    unreliable. Null texts and texts with no letters are labelled `und`, score 0 and are rejected,
    as are all texts if `dictionaries` is empty. Existing columns with these names are overwritten.
    No shuffle is required.
    """

    @F.arrow_udf("lang_pred string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(dictionaries)
        for texts in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                yield pa.array(
                    [classifier.verdict(text) for text in strings(texts[rows])],
                    _PREDICTION_TYPE,
                )

    # Mark the UDF nondeterministic so a filter on its output does not compress every text twice.
    predictions = documents.withColumn(
        "lang_pred", classify.asNondeterministic()("text")
    )
    lang = F.col("lang_pred")["lang_pred"]
    score = F.col("lang_pred")["score"]
    rejected = (lang == UNDETERMINED) | (score < min_margin)
    return predictions.withColumns(
        {"lang_pred": lang, "score": score, "rejected": rejected}
    )


class _LanguageClassifier:
    """Per-task classifier with one compressor for each language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = sorted(dictionaries)
        contents = [dictionaries[lang] for lang in self.languages]
        baseline = [_PADDING] if len(contents) == 1 else []
        self.compressors = [
            _make_compressor(content) for content in contents + baseline
        ]
        self.overhead = len(_make_compressor(_PADDING).compress(_PADDING))

    def verdict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words = _split_words(text)
        chunks = [
            b" ".join(
                [b"", *dict.fromkeys(words[start : start + _CHUNK_WORDS]), _PADDING]
            )
            for start in range(0, len(words), _CHUNK_WORDS)
        ]
        sizes = [
            sum(
                max(len(compressor.compress(chunk)) - self.overhead, 1)
                for chunk in chunks
            )
            for compressor in self.compressors
        ]
        best_idx = min(range(len(self.languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        return self.languages[best_idx], max(1 - best_size / min(sizes), 0.0)


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor tuned to find matches as small as a single short word."""
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            search_log=3,
            window_log=max(18, len(content).bit_length() + 1),
            hash_log=16,
            chain_log=16,
            write_content_size=False,
        ),
    )


def _split_words(text: str) -> list[bytes]:
    """Tokenise text into lowercase runs of letters and marks."""
    codes = code_points(text.lower())
    normalised = np.where(_IS_WORD_CHAR.take(codes, mode="clip"), codes, ord(" "))
    return normalised.tobytes().decode("utf-32-le").encode().split()
