"""Token counts of whole texts without making token ids.

Language-model budgets need the number of tokens of every document, not the
tokens.  Texts repeat the same words over and over, so the tokenizer sees each
distinct pre-token (a run of characters without ASCII white space) of the corpus
once, and a document's count is the sum over its pre-tokens of frequency times
pieces.

The join of pieces and frequencies is split by how common a pre-token is.  At most
``FREQUENT`` pre-tokens can each make up 1/``FREQUENT`` of all (text, pre-token)
pairs; these few cover most of every text, are sent to all tasks and are summed
where the text lies.  Only the rare rest is shuffled, and no key of that join is hot.

This gives the library's own counts for tokenizers that drop white space and
never merge across it, such as word-level BPE with word ends.  Special strings
inside a text count as the library's default has it.

Defined results: a NULL or empty text has 0 bytes and 0 tokens.  Input columns
are kept; those named like a result are replaced.
"""

from __future__ import annotations

import functools
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickvault.llm.columns import free_name, text_or_empty
from clickvault.session import new_run_dir

FREQUENT = 1_000_000
# Longer pre-tokens are never sent to all tasks, which bounds the bytes sent.
_FREQUENT_BYTES = 50
# Distinct pre-tokens that a task gathers before it passes them on.
_GATHERED = 300_000
_LONG_TEXT = 1 << 20
_WORD = re.compile(rb"[^ \t-\r]+")


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder: compressed, and read by column."""
    path = new_run_dir(df.sparkSession, "token_counts")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _pre_tokens(text: bytes) -> Iterable[bytes]:
    if len(text) < _LONG_TEXT:
        return text.split()
    return (m.group() for m in _WORD.finditer(text))


def _texts_per_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts to rows (word, texts): in how many of the task's texts a pre-token occurs."""

    def gathered(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "texts"])

    found = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(set(_pre_tokens(text.as_py().encode())))
            if len(found) > _GATHERED:
                yield gathered(found)
                found = Counter()
    yield gathered(found)


@functools.lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """One tokenizer per Python worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _corpus_words(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """word, texts and pieces of every distinct pre-token of the corpus."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("long")
    def pieces(words: pa.Array) -> pa.Array:
        encoded = _tokenizer(shared.value).encode_batch_fast(
            [w.decode() for w in words.to_pylist()], add_special_tokens=False
        )
        return pa.array(map(len, encoded), pa.int64())

    words = texts.mapInArrow(_texts_per_word, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    return _written(words.withColumn("pieces", pieces("word")))


def _frequent_pieces(words: DataFrame, frequent: int) -> dict[bytes, int]:
    """Pieces of the pre-tokens that make up at least 1/``frequent`` of all pairs of text and pre-token."""
    pairs = words.agg(F.sum("texts")).first()[0] or 0
    common = words.where((F.col("texts") * frequent >= pairs) & (F.octet_length("word") <= _FREQUENT_BYTES))
    found = common.select("word", "pieces").toArrow()
    return dict(zip(found["word"].to_pylist(), found["pieces"].to_pylist()))


def _text_totals(texts: DataFrame, words: DataFrame, frequent: int) -> DataFrame:
    """mark and n_tokens of every distinct text, given rows (text, mark)."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequent_pieces(words, frequent))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            known, ends, rare, times = [], [0], [], []
            for text in batch.column("text"):
                total = 0
                for word, n in Counter(_pre_tokens(text.as_py().encode())).items():
                    if word in common:
                        total += n * common[word]
                    else:
                        rare.append(word)
                        times.append(n)
                known.append(total)
                ends.append(len(rare))
            each = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "n"])
            rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("mark"), pa.array(known, pa.int64()), rest], ["mark", "known", "rare"]
            )

    summed = texts.mapInArrow(sums, "mark struct<a: long, b: long>, known long, rare array<struct<word: binary, n: long>>")
    # Row numbers compress well in the shuffle; marks would not.
    each = _written(summed.withColumn("row", F.monotonically_increasing_id()))
    rest = (
        each.select("row", F.inline("rare"))
        .join(words.select("word", "pieces"), "word")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("pieces")).alias("rest"))
    )
    total = F.any_value(F.col("known") + F.coalesce("rest", F.lit(0)))
    return each.select("row", "mark", "known").join(rest, "row", "left").groupBy("mark").agg(total.alias("n_tokens"))


def default_tokenizer_file() -> str:
    """The 49k word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text: str = "text",
    limit: int = 2048,
    frequent: int = FREQUENT,
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Texts travel only if the caller keeps their column.
    """
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    content = text_or_empty(text)
    marked = F.struct(F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b"))
    texts = docs.select(content.alias("text"), marked.alias("mark")).where("text != ''")
    totals = _text_totals(texts, _corpus_words(texts.select("text"), tokenizer_json), frequent)
    mark, tokens = free_name(docs, "mark"), free_name(docs, "tokens")
    sized = docs.withColumns({"n_bytes": F.octet_length(content).cast("long"), mark: marked})
    n_tokens = F.coalesce(F.col(tokens), F.lit(0))
    counted = sized.join(totals.toDF(mark, tokens), mark, "left")
    return counted.withColumns({"n_tokens": n_tokens, "over_limit": n_tokens > limit}).drop(mark, tokens)
