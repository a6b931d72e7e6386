"""Run one corpus operator as a job that reads a Parquet table and writes to a folder.

Commands never overwrite data: the output folder must not exist, unless it is a token ledger.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chartroom.errors import ChartroomError, MissingInputError
from chartroom.llm import token_ledger, toxicity
from chartroom.llm.decontamination import (
    CONTAMINATION_THRESHOLD_PERCENT,
    WINDOW_WORDS,
    decontaminate,
)
from chartroom.llm.extraction import extract_text
from chartroom.llm.language_model import score_texts
from chartroom.llm.mixing import MixConfig, mix
from chartroom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from chartroom.llm.phrase_index import PhraseIndex, extract_terms
from chartroom.llm.quality import assess_quality, filter_by_quality
from chartroom.llm.queries import SURROGATE_KEY_SETTING
from chartroom.llm.sharding import assign_shards, write_shards
from chartroom.llm.surrogates import pseudonymize
from chartroom.llm.tokenizing import count_tokens, load_tokenizer
from chartroom.runtime import build_session
from chartroom.sources.folder import Folder
from chartroom.sources.lake import Lake

log = logging.getLogger(__name__)

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def _extract(pages: DataFrame, given: Namespace) -> DataFrame:
    """Replace each web page's HTML with its extracted article text."""
    return extract_text(pages)


def _filter(docs: DataFrame, given: Namespace) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return assess_quality(docs) if given.report else filter_by_quality(docs)


def _deduplicate(docs: DataFrame, given: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(
        docs, SimilarityConfig(given.shingle_words, given.percent)
    )


def _decontaminate(docs: DataFrame, given: Namespace) -> DataFrame:
    """Drop the documents that overlap with a benchmark."""
    benchmark = docs.sparkSession.read.parquet(given.benchmark)
    return decontaminate(docs, benchmark, given.window, given.percent)


def _build_index(docs: DataFrame, given: Namespace) -> None:
    """Build and save a positional index of the corpus."""
    PhraseIndex.build(docs, given.out)


def _search_index(wanted: DataFrame, given: Namespace) -> DataFrame:
    """Run each input text as a phrase query against a saved index."""
    index = PhraseIndex(wanted.sparkSession, given.index)
    phrases = wanted.select(col("text").alias("phrase")).dropna().distinct()
    phrases = phrases.withColumn("terms", extract_terms(col("phrase")))
    matches = (
        index.find_near(phrases, given.within)
        if given.within
        else index.find_exact(phrases)
    )
    return matches.select("phrase", "document.doc_id", "start", "end")


def _pseudonymize(docs: DataFrame, given: Namespace) -> DataFrame:
    """Replace PII with surrogate values, using the key in the session config."""
    if not (key := docs.sparkSession.conf.get(SURROGATE_KEY_SETTING, None)):
        raise MissingInputError(
            f"set {SURROGATE_KEY_SETTING}, so that all batches agree"
        )
    return pseudonymize(docs, key)


def _train_toxicity(docs: DataFrame, given: Namespace) -> None:
    """Train a toxicity model on labelled documents and save it."""
    labels = docs.sparkSession.read.parquet(given.labels)
    toxicity.save_model(docs.sparkSession, toxicity.train(docs, labels), given.out)


def _score_toxicity(docs: DataFrame, given: Namespace) -> DataFrame:
    """Score documents with a saved toxicity model."""
    if not (Folder(docs.sparkSession, given.model) / toxicity.MODEL_FILE).exists():
        raise MissingInputError(f"{given.model} holds no toxicity model")
    return toxicity.score(docs, toxicity.load_model(docs.sparkSession, given.model))


def _score_fluency(docs: DataFrame, given: Namespace) -> DataFrame:
    """Score all documents with an n-gram model trained on a subset of them."""
    return score_texts(docs, expr(given.train_where), given.order).scores


def _mix(docs: DataFrame, given: Namespace) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight."""
    return mix(
        docs, MixConfig(dict(given.weights), given.volume, given.max_copies, given.seed)
    )


def _shard(docs: DataFrame, given: Namespace) -> None:
    """Write documents as shuffled shards."""
    write_shards(assign_shards(docs, given.shards), given.out)


def _count_tokens(docs: DataFrame, given: Namespace) -> None:
    """Commit new, updated and deleted documents to a token ledger; idempotent per batch name."""
    spark = docs.sparkSession
    ledger = Lake(docs.sparkSession, given.out)
    tokenizers = [
        load_tokenizer(file.name, str(file.parent)) for file in given.tokenizers
    ]
    deleted_ids = spark.read.parquet(given.deleted) if given.deleted else None
    token_ledger.commit_batch(
        ledger, given.batch, count_tokens(docs, tokenizers), deleted_ids
    )
    if given.compact:
        token_ledger.compact(ledger)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m chartroom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("out", help="the folder to write to")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_command("extract", _extract)
    add_option = add_command("filter", _filter)
    add_option(
        "--report",
        action="store_true",
        help="keep all rows and add the rules they break",
    )
    add_option = add_command("dedup", _deduplicate)
    add_option("--shingle-words", type=int, default=SimilarityConfig.shingle_words)
    add_option(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the least similarity of a link",
    )
    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="a Parquet table of item_id and text")
    add_option("--window", type=int, default=WINDOW_WORDS)
    add_option(
        "--percent",
        type=int,
        default=CONTAMINATION_THRESHOLD_PERCENT,
        help="the least share of hit words",
    )
    add_command("index", _build_index)
    add_option = add_command("search", _search_index)
    add_option("--index", required=True, help="what the index command wrote")
    add_option(
        "--within", type=int, help="accept the words in any order among this many"
    )
    add_command("pseudonymize", _pseudonymize)
    add_option = add_command("train-toxicity", _train_toxicity)
    add_option("--labels", required=True, help="a Parquet table of doc_id and toxic")
    add_option = add_command("score-toxicity", _score_toxicity)
    add_option("--model", required=True, help="what train-toxicity wrote")
    add_option = add_command("score-fluency", _score_fluency)
    add_option(
        "--train-where",
        required=True,
        help="an SQL condition for the rows to learn from",
    )
    add_option("--order", type=int, default=3)
    add_option = add_command("mix", _mix)
    add_option(
        "--weights",
        required=True,
        nargs="+",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--volume", type=float, default=MixConfig.volume, help="words out per word in"
    )
    add_option("--max-copies", type=int, default=MixConfig.max_copies)
    add_option("--seed", type=int, default=MixConfig.seed)
    add_option = add_command("shard", _shard)
    add_option("--shards", required=True, type=int)
    add_option = add_command("count-tokens", _count_tokens)
    add_option(
        "--batch",
        required=True,
        help="a name; a batch sent again under it changes nothing",
    )
    add_option("--tokenizers", required=True, nargs="+", type=Path, metavar="FILE")
    add_option("--deleted", help="a Parquet table of the doc_id that leave")
    add_option("--compact", action="store_true", help="then drop the journal's history")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on an expected error, such as missing input or existing output."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        if args.job is not _count_tokens and Folder(spark, args.out).exists():
            raise ChartroomError(f"{args.out} exists already")
        result = args.job(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.out)
    except (ChartroomError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0
