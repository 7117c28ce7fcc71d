"""Language identification by unigram models that sum over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word's
probability in a language is the sum, over all ways to cut it into pieces, of the product
of their probabilities; the forward algorithm finds it without listing the cuts. A text's
score is the product over its words. The piece probabilities come from labelled texts by
expectation maximisation, whose counting runs on the cluster.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.stored import store
from starmart.llm.shared import WordMemo, held, text_slices

MARK = "▁"  # starts a word in the vocabulary
WORDS = re.compile(r"[^\W\d_]+")  # runs of letters
# After so many letters of a word, probabilities go on from 1 and their logarithms are set
# aside, so those of long runs, as in scripts without spaces, stay within range.
RESCALE = 32
UNDETERMINED = "und"
# Probability of a character that the vocabulary lacks, alike in all languages.
UNKNOWN_CHARACTER = 1e-6
# Expected count that every piece has in every language before any text is seen.
PRIOR_COUNT = 0.05


@dataclass
class LanguageModel:
    """Languages in order, the row of each piece in ``table``, and there its probability in
    each language. The last row is for characters that no piece has."""

    languages: list[str]
    index: dict[str, int]
    table: np.ndarray
    longest: int  # characters of the longest piece
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def read_vocabulary(model_file: str) -> list[str]:
    """The text pieces of a SentencePiece model."""
    with open(model_file, "rb") as f:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    return [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]


def words_of(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def word_log_probabilities(words: list[str], model: LanguageModel) -> Iterator[tuple[float, ...]]:
    """Log probability of each word in each language, by the forward algorithm.

    The words are in sorted order, so each distinct beginning is one node that all words
    with it share. First the pieces that end at each node are looked up; then the sums are
    taken for all nodes of one length at a time."""
    # For each length of a beginning: the node, the node where the piece starts, the piece.
    ends: dict[int, tuple[list[int], list[int], list[int]]] = defaultdict(lambda: ([], [], []))
    parents: dict[int, list[int]] = defaultdict(list)  # of each node of a length, one letter shorter
    path, before, nodes, last_nodes = [0], "", 1, []
    pieces, longest, unknown = model.index, model.longest, len(model.table) - 1
    for word in words:
        word = MARK + word
        del path[len(os.path.commonprefix((before, word))) + 1:]
        for end in range(len(path), len(word) + 1):
            to, start_nodes, found = ends[end]
            if word[end - 1] not in pieces:
                to.append(nodes)
                start_nodes.append(path[end - 1])
                found.append(unknown)
            for start in range(max(0, end - longest), end):
                piece = pieces.get(word[start:end])
                if piece is not None:
                    to.append(nodes)
                    start_nodes.append(path[start])
                    found.append(piece)
            parents[end].append(path[end - 1])
            path.append(nodes)
            nodes += 1
        last_nodes.append(path[-1])
        before = word
    sums = np.ones((nodes, len(model.languages)))
    aside = np.zeros_like(sums) if max(ends, default=0) >= RESCALE else None
    for length in sorted(ends):
        to, start_nodes, found = map(np.array, ends[length])
        first = np.flatnonzero(np.diff(to, prepend=-1))
        parts = sums[start_nodes] * model.table[found]
        if length > RESCALE:
            common = aside[parents[length]]
            parts *= np.exp(aside[start_nodes] - np.repeat(common, np.diff(first, append=len(to)), axis=0))
            aside[to[first]] = common
        sums[to[first]] = np.add.reduceat(parts, first)
        if length % RESCALE == 0:
            aside[to[first]] += np.log(sums[to[first]])
            sums[to[first]] = 1
    logs = np.log(sums[last_nodes])
    yield from map(tuple, (logs if aside is None else logs + aside[last_nodes]).tolist())


def expected_pieces(word: str, pieces: dict[str, float], longest: int) -> Iterator[tuple[str, float]]:
    """How often each piece (of at most ``longest`` characters) occurs in the word, on
    average over its segmentations."""
    word = MARK + word
    forward, aside, spans = [1.0], [0.0], []  # ``aside``: logarithms set aside, as in RESCALE
    for end in range(1, len(word) + 1):
        here = [] if word[end - 1] in pieces else [(end - 1, None, UNKNOWN_CHARACTER)]
        for start in range(max(0, end - longest), end):
            piece = word[start:end]
            share = pieces.get(piece)
            if share is not None:
                here.append((start, piece, share if aside[start] == aside[-1] else share * math.exp(aside[start] - aside[-1])))
        total = sum(forward[start] * share for start, _, share in here)
        scale = total if end % RESCALE == 0 else 1.0
        forward.append(total / scale)
        aside.append(aside[-1] + math.log(scale))
        spans += [(start, end, piece, share / scale) for start, piece, share in here]
    backward = [0.0] * len(word) + [1 / forward[-1]]
    for start, end, piece, share in reversed(spans):
        share *= backward[end]
        backward[start] += share
        if piece:
            yield piece, forward[start] * share


def train_language_model(labelled: DataFrame, model_file: str, texts_per_language: int = 500, rounds: int = 2,
                         id_column: str = "doc_id", text_column: str = "text",
                         language_column: str = "lang") -> LanguageModel:
    """Fit piece probabilities on about ``texts_per_language`` whole texts of each language
    (all, if fewer), chosen by a hash of their ids.

    Rows without a text or a language are left out. Without any labelled row the model
    knows no language. Only the piece counts, which the vocabulary bounds, come to the
    driver."""
    spark = labelled.sparkSession
    rows = labelled.select(labelled[id_column].alias("id"), labelled[text_column].alias("text"),
                           labelled[language_column].alias("language")).where("text is not null and language is not null")
    sizes = dict(rows.groupBy("language").count().collect())
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "id"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for language, n in sorted(sizes.items()):
        chosen |= (F.col("language") == language) & (draw < texts_per_language / n)
    sample = rows.where(chosen).select("language", "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1).to_pylist()):
                counts = Counter((languages[first + i], word) for i, text in enumerate(texts) for word in words_of(text))
                yield _records(((language, word, n) for (language, word), n in counts.items()),
                               ("language", "word", "n"), (pa.string(), pa.string(), pa.float64()))

    words = store(sample.mapInArrow(count_words, "language string, word string, n double")
                  .groupBy("language", "word").agg(F.sum("n").alias("n")), "language-words")
    vocabulary = read_vocabulary(model_file)
    longest = max(map(len, vocabulary))
    languages = sorted(sizes)
    models = {language: dict.fromkeys(vocabulary, 1 / len(vocabulary)) for language in languages}
    for _ in range(rounds if languages else 0):
        sent = spark.sparkContext.broadcast(models)

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[tuple[str, str], float] = defaultdict(float)
            for batch in batches:
                for language, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    for piece, share in expected_pieces(word, sent.value[language], longest):
                        counts[language, piece] += n * share
            yield _records(((language, piece, n) for (language, piece), n in counts.items()),
                           ("language", "piece", "n"), (pa.string(), pa.string(), pa.float64()))

        counted = words.mapInArrow(count_pieces, "language string, piece string, n double") \
            .groupBy("language", "piece").agg(F.sum("n").alias("n")).collect()
        seen: dict[str, dict[str, float]] = {language: {} for language in languages}
        for language, piece, n in counted:
            seen[language][piece] = n
        models = {}
        for language, counts in seen.items():
            total = sum(counts.values()) + PRIOR_COUNT * len(vocabulary)
            models[language] = {piece: (counts.get(piece, 0.0) + PRIOR_COUNT) / total for piece in vocabulary}
    table = np.array([[models[x][p] for x in languages] for p in vocabulary] + [[UNKNOWN_CHARACTER] * len(languages)])
    return LanguageModel(languages, {piece: i for i, piece in enumerate(vocabulary)}, table, longest)


def _records(rows: Iterable[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def most_likely(scores: list[float], languages: list[str]) -> tuple[str, float]:
    """The best-scored language (the first by name among equals) and its share of the
    probability of all."""
    best = max(range(len(scores)), key=scores.__getitem__)
    return languages[best], 1 / sum(math.exp(s - scores[best]) for s in scores)


def predict_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                     text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """For each row its id, ``lang_pred`` and ``score``, the model's probability of that
    language from 0 to 1.

    Only the text counts. A text that is null, empty or without a letter is ``und`` with
    score 0, as is every text if the model knows no language. Texts of any length count
    whole. Null ids stay null, repeated rows give repeated results, an empty table gives no
    rows. A ``row_column`` of any type, such as the whole row, is passed through; further
    columns are ignored."""
    passed = [row_column] if row_column else []
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        languages = model.languages
        memo = held(model.key, lambda: WordMemo(lambda words: word_log_probabilities(words, model)))
        for batch in batches:
            found = []
            for _, texts in text_slices(batch.column(1).to_pylist()):
                split = [words_of(text) if languages and has_letter(text) else [] for text in texts]
                memo.learn(split)
                found += [most_likely([sum(c) for c in zip(*map(memo.__getitem__, words))], languages)
                          if words else (UNDETERMINED, 0.0) for words in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 *batch.columns[2:]], names=[id_column, "lang_pred", "score", *passed])

    rows = documents.select(documents[id_column].cast("long").alias(id_column), documents[text_column], *passed)
    schema = T.StructType([T.StructField(id_column, T.LongType()), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), *(documents.schema[c] for c in passed)])
    return rows.mapInArrow(predict, schema)
