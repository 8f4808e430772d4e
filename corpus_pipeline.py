"""Clean and tokenize raw documents using the operators in `touchline.llm`.

Each stage processes the full output of the previous stage and is written to the shared checkpoint
directory before the next one starts. All stages except the last preserve their input columns. Empty
input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, jaccard, language, lines
from touchline.llm.bpe import Tokenizer
from touchline.llm.corpus import read, checkpoint_rows
from touchline.llm.queries import TOKENIZER_FILE
from touchline.session import session_builder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents and drop documents with no confident language prediction.

    Null texts and texts with no letters are also dropped. If no document has a `lang` label, the
    result is empty.
    """
    texts_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = language.identify_languages(
        texts_df, language.train_dictionaries(docs)
    )
    return predictions_df.filter(~F.col("rejected")).select("row.*")


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and update `n_chars`.

    Documents reduced to whitespace are dropped. Null and blank input texts pass through unchanged.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduped_df = lines.remove_common_blocks(
        docs.select("doc_id", "text", other_columns)
    )
    is_modified = F.col("removed_lines") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest document id.

    Null and empty texts form a single cluster.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in `sf_dir`. Null texts are kept."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text for each row.

    A null text produces no tokens.
    """
    round_trip = Tokenizer.from_file(TOKENIZER_FILE).round_trip("text")
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_copied_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
