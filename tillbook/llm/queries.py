"""Queries that run the operators with production settings, plus reference SQL for the exact operators.

Every query takes a SparkSession and a table folder and returns a DataFrame. The SQL runs on DuckDB
over views named after the tables, and serves as an independent reference implementation for tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.block_search import quantize, top_inner_products
from tillbook.llm.documents import collapse_whitespace
from tillbook.llm.domains import train_domain_classifier
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_dedup import remove_duplicate_lines
from tillbook.llm.mixing import Mixture, compute_sampling_rates
from tillbook.llm.packing import pack_pieces
from tillbook.llm.simhash import find_near_duplicates
from tillbook.llm.substring_dedup import remove_duplicate_passages
from tillbook.llm.tokens import tokenize_pieces
from tillbook.runtime.files import literal_pattern
from tillbook.sources.tables import table_path

SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Favour clean text and downweight large sources. There is no upsampling, so the mix must be smaller than the corpus.
MIXTURE = Mixture(
    domains={"clean": 0.9, "low_quality": 0.07, "toxic": 0.03},
    source_exponent=0.5,
    budget=0.6,
    max_rate=1.0,
)

EXACT_COPIES_SQL = r"""
with normalised as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text from documents
)
select doc_id,
       min(doc_id) over (partition by text) as keep_id,
       count(*) over (partition by text) as group_size,
       row_number() over (partition by text order by doc_id nulls last) = 1 as kept,
       sha256(text) as text_sha256
from normalised
"""

NEAREST_VECTORS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores as (
    select query.vec_id as query_id, other.vec_id, list_inner_product(query.vector, other.vector)::bigint as score
    from vectors as query join vectors as other on query.vec_id != other.vec_id
    where query.vec_id % 20 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 20
"""

REPEATED_PASSAGES_SQL = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
),
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from split
),
windows as (
    select *, string_agg(word, ' ') over (
        partition by doc_id order by place rows between current row and 34 following
    ) as passage
    from placed
),
starts as (
    select *, place + 34 <= n_words and count(*) over (partition by passage) > 1 as repeats from windows
),
judged as (
    select doc_id, place, word, bool_or(repeats) over (
        partition by doc_id order by place rows between 34 preceding and current row
    ) as removed
    from starts
)
select doc_id,
       count(word) as n_words,
       count(*) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from split left join judged using (doc_id)
group by doc_id
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    groups = find_exact_duplicates(read_corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, domain posteriors, sampling rate and copy count under `MIXTURE`."""
    rates = compute_quality_mix_rates(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )
    posteriors = [
        F.col("posteriors")[index].alias(f"p_{name}")
        for index, name in enumerate(MIXTURE.domains)
    ]
    return rates.select(
        "doc_id",
        "source",
        F.col("tokens").cast("bigint"),
        *posteriors,
        "rate",
        "copies",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word passages, and hash the remaining text."""
    deduplicated = remove_duplicate_passages(
        read_corpus_table(spark, folder, "documents"), window=35
    )
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_pieces(
        tokenize_documents(read_corpus_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its connected component."""
    groups = find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing lines that match an earlier line exactly or within one word edit."""
    return remove_duplicate_lines(
        read_corpus_table(spark, folder, "documents"), max_edits=1, min_words=5
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_quality_mix_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute sampling rates for `MIXTURE` with a domain classifier trained on the `quality` and `toxic` labels."""
    domain = F.expr(
        "case when quality = 0 then 'low_quality' when toxic = 1 then 'toxic'"
        " when quality = 1 and toxic = 0 then 'clean' end as domain"
    )
    classifier = train_domain_classifier(
        docs, labels.select("doc_id", domain), list(MIXTURE.domains)
    )
    return compute_sampling_rates(docs, classifier, MIXTURE)


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize into pieces that fit a sequence, with `ids` and `ids_crc32`. The folder defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_pattern(table_path(folder, name)))
