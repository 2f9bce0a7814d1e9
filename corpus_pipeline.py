"""From raw documents to packed training sequences: language filter, two deduplications, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the table directory. Every stage but
the last returns a subset of its input rows unchanged, including any extra columns. Handling of nulls,
ties and duplicate rows is defined by the underlying operators. All stages accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.execution import store
from tillbook.llm.language import keep_known_languages, train_language_model
from tillbook.llm.mixing import apply_sampling_rates
from tillbook.llm.packing import pack_pieces
from tillbook.llm.queries import (
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    SIMHASH_RADIUS,
    compute_quality_mix_rates,
    read_corpus_table,
    tokenize_documents,
)
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.runtime.scratch import temporary_scratch
from tillbook.runtime.session import build_session
from tillbook.sources.warehouse import Warehouse


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no language above chance.

    Null texts and texts with no letters are dropped. Unlabelled documents are classified like any other.
    Without training data the model has no languages, so the result is empty.
    """
    return keep_known_languages(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster. Null text counts as empty."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mix of sources and quality domains. Null counts as its own source."""
    return apply_sampling_rates(
        docs,
        compute_quality_mix_rates(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with token ids, into sequences. Null text yields only the end token."""
    return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, location: str) -> DataFrame:
    """Like `run`, but commit each output to the warehouse at `location` as a table named after its stage.

    A rerun resumes after the last completed stage, so the input tables must not change between runs.
    Raises ValueError if `location` holds unrelated state, such as stages run on another input directory.
    """
    warehouse = Warehouse(spark, location)
    step_ids = {name: f"{name} of {sf_dir.rstrip('/')}" for name, _ in STAGES}
    snapshot = warehouse.snapshot()
    if snapshot.marks.keys() - step_ids.values() or snapshot.tables.keys() - step_ids:
        raise ValueError(f"{location} holds other work than the stages of {sf_dir}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        warehouse.run_once(
            step_ids[name], lambda tx: tx.replace(name, stage(spark, docs, sf_dir))
        )
        docs = warehouse.read(name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, so that a stopped run can continue",
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        packed_df = (
            run_resumably(spark, args.folder, args.stages)
            if args.stages
            else run(spark, args.folder)
        )
        packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
