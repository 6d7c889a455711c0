"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables, and
processes the full output of the previous stage. Every stage except the last returns only the
columns of `documents`. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm import toxicity
from buslake.llm.near_duplicates import drop_near_duplicates
from buslake.llm.packing import assemble_sequences, pack_documents
from buslake.llm.pii import find_personal_data
from buslake.llm.queries import PACKING_VOCABULARY
from buslake.llm.repeats import remove_repeated_substrings
from buslake.llm.steps import materialize_step
from buslake.llm.tables import read_table, get_tokenizer_path
from buslake.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Update `text` and recompute `n_chars` where `new_text` differs. Null text stays null."""
    is_changed = new_text != F.col("text")
    updated_columns = {
        "text": F.when(is_changed, new_text).otherwise(F.col("text")),
        "n_chars": F.when(is_changed, F.length(new_text)).otherwise(F.col("n_chars")),
    }
    return docs.withColumns(updated_columns).select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `labels`. Keep null and empty texts."""
    labels_df = read_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    scored_df = toxicity.score_toxicity(
        docs.select(COLUMNS), toxicity.train_toxicity_model(docs, labels_df)
    )
    return scored_df.filter("predicted = 0").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a lower-ID document. Keep all rows, even if emptied."""
    return _replace_text(
        remove_repeated_substrings(docs.select(COLUMNS)), F.col("kept_text")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. Keep all rows."""
    return _replace_text(find_personal_data(docs.select(COLUMNS)), F.col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens (at minimum its EOS token) into sequences of up to 2,048 tokens.

    Chunks include their token `ids` because the training job has no table of the cleaned texts.
    """
    return pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    chunks_df = run(spark or build_session(), args.tables)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
