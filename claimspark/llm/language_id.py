"""Language of texts, word by word, so that texts mixing languages are understood.

A linear-chain conditional random field labels every word. What speaks for a
language is a word's own form, its beginning and end, and the strings of three
bytes in it; learned transitions make neighbouring words likely to agree. The
forward-backward algorithm gives every word's probabilities, and a text's
language is the one that most of its words most probably have.

The field is fitted on a sample of labelled texts, bounded for each language;
every language that occurs is learned. Its training sequences join stretches of different texts, so it also sees changes of
language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.blocks import LOWER, Spans, Texts, byte_values, documents, mix, ranges, slices, string_bytes, words

# The fit reads about this many texts of each language: whole, or of long ones stretches spread evenly from start to end.
SAMPLE_TEXTS = 600
SAMPLE_STRETCHES = 6
STRETCH_CHARACTERS = 250
HASH_BITS = 16
SEQUENCE = 48  # words of a training sequence
BATCH = 64
ROUNDS = 3
# Bytes of text whose words are labelled side by side, and the words of a long text that advance together.
LABEL_BYTES = 1 << 20
FEW_LABELS = 16  # with more, fewer bytes are labelled side by side
STRETCH = 64
LISTED_WORDS = 2048
UNKNOWN = "und"
FOLDS = 5

_LETTER = regex.compile(r"\p{L}")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def _slot(fingerprint: np.ndarray, kind: int) -> np.ndarray:
    return (mix(fingerprint + np.uint64(kind)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What describes the words of some texts, as slots in the table of weights.

    Returns one row of slots per word for its form, beginnings and ends; the
    slot of every string of three bytes; the range of these strings that lies
    in each word, as two columns; and each document's bounds in words.
    """
    data = LOWER[texts.data]
    starts, ends, bounds = words(texts)
    spans = Spans(byte_values(data))
    cut = [(starts, ends), *((starts, np.minimum(starts + n, ends)) for n in (2, 3)), *((np.maximum(ends - n, starts), ends) for n in (2, 3, 4))]
    whole = np.stack([_slot(spans.of(a, b), kind) for kind, (a, b) in enumerate(cut, 1)], 1) if len(starts) else np.empty((0, 6), np.int64)
    inside = np.stack([starts, np.maximum(ends - 2, starts)], 1)
    return whole, (spans.every(3) >> np.uint64(64 - HASH_BITS)).astype(np.int64), inside, bounds


def sums_before(rows: np.ndarray) -> np.ndarray:
    """The sum of all rows before each one, and of all rows at the end. Column by column, which is much faster."""
    out = np.zeros((rows.shape[1], len(rows) + 1))
    for column, sums in zip(rows.T.astype(np.float64), out):
        np.cumsum(column, out=sums[1:])
    return out.T


def emissions(texts: Texts, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much each word speaks for each label, and the documents' bounds in words."""
    whole, strings, inside, bounds = features(texts)
    sums = sums_before(weights[strings])
    inside = np.minimum(inside, len(strings))
    return weights[whole].sum(1) + sums[inside[:, 1]] - sums[inside[:, 0]], bounds


def word_emissions(parts: list[Texts], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`emissions`, for several sets of texts. Each distinct word is looked at once."""
    found, names, before = [], [], 0
    for part in parts:
        data = LOWER[part.data]
        starts, ends, bounds = words(part)
        names.append(Spans(byte_values(data)).of(starts, ends))
        found.append((data, starts + before, ends - starts, np.diff(bounds)))
        before += len(data)
    data, starts, lengths, sizes = (np.concatenate(column) for column in zip(*found))
    _, first, place = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    starts, lengths = starts[first], lengths[first]
    scores = np.empty((len(starts), weights.shape[1]))
    # The distinct words as short texts, a space after each word: small arrays stay in the processor's cache.
    for low in range(0, len(starts), LISTED_WORDS):
        start, length = starts[low : low + LISTED_WORDS], lengths[low : low + LISTED_WORDS]
        listed = np.full(int(length.sum()) + len(length), 0x20, np.uint8)
        listed[ranges(np.cumsum(length + 1) - length - 1, length)] = data[ranges(start, length)]
        scores[low : low + LISTED_WORDS], _ = emissions(Texts(np.zeros(1, np.int64), listed, np.array([0, len(listed)])), weights)
    return scores[place], np.r_[0, np.cumsum(sizes)]


def _side_by_side(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequences ordered from the longest on, where each starts, and how many still run at every step."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(1, int(lengths.max(initial=0)) + 1)
    return order, bounds[:-1][order], np.searchsorted(-lengths[order], -steps, "right").tolist()


def _likely(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores


def _passages(scores: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> np.ndarray:
    """For each stretch of words, how the labels before its first word carry over to its last word."""
    likely, (order, start, running) = _likely(scores), _side_by_side(bounds)
    kinds = len(step)
    carried = np.tile(np.eye(kinds), (len(start), 1, 1))
    for t, n in enumerate(running):
        now = (carried[:n].reshape(-1, kinds) @ step).reshape(-1, kinds, kinds) if t else carried[:n]
        now = now * likely[start[:n] + t][:, None, :]
        carried[:n] = now / now.max((1, 2), keepdims=True)
    out = np.empty_like(carried)
    out[order] = carried
    return out


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Every word's probability of each label, given its whole document.

    Long documents are cut into stretches that advance side by side. What a
    stretch makes of the labels before it is one small matrix; these link the
    stretches of a document, so the result is that of the uncut document.
    """
    parts = -(-np.diff(bounds) // stretch)
    cuts = np.r_[np.repeat(bounds[:-1], parts) + ranges(np.zeros_like(parts), parts) * stretch, bounds[-1]]
    enter, leave = np.ones((len(cuts) - 1, len(moves))), np.ones((len(cuts) - 1, len(moves)))
    if parts.max(initial=0) > 1:
        step = np.exp(moves)
        across = _passages(scores, cuts, step)
        _, lead, running = _side_by_side(np.r_[0, np.cumsum(parts)])
        for i in range(1, len(running)):
            at = lead[: running[i]] + i
            ahead = np.einsum("nj,njk->nk", enter[at - 1], across[at - 1]) @ step
            enter[at] = ahead / ahead.sum(1, keepdims=True)
        for i in range(len(running) - 1, 0, -1):
            at = lead[: running[i]] + i
            back = np.einsum("njk,nk->nj", across[at], leave[at]) @ step.T
            leave[at - 1] = back / back.sum(1, keepdims=True)
    return forward_backward(scores, cuts, moves, enter, leave)[1]


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray, enter: np.ndarray | None = None, leave: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Every word's probability of each label, given the words up to it, and given its whole sequence.

    Sequences advance side by side. ``enter`` and ``leave`` tell how much the
    words before and after each sequence speak for the labels at its ends.
    """
    likely, (order, start, running) = _likely(scores), _side_by_side(bounds)
    step, past = np.exp(moves), np.empty_like(likely)
    forward = np.ones((len(start), len(moves))) if enter is None else enter[order]
    for t, n in enumerate(running):
        at = start[:n] + t
        forward = (forward[:n] @ step if t else forward[:n]) * likely[at]
        forward /= forward.sum(1, keepdims=True)
        past[at] = forward
    out = np.empty_like(past)
    ahead = np.ones((len(start), len(moves))) if leave is None else leave[order]
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = start[:n] + t
        both = past[at] * ahead[:n]
        out[at] = both / both.sum(1, keepdims=True)
        back = (ahead[:n] * likely[at]) @ step.T
        ahead[:n] = back / back.sum(1, keepdims=True)
    return past, out


class Field:
    """A fitted field: its labels, the weight of every slot for each, and the weight of each transition."""

    def __init__(self, labels: list[str], weights: np.ndarray, moves: np.ndarray):
        self.labels, self.weights, self.moves = labels, weights, moves


def fit_field(texts: list[str], labels: list[str], seed: int = 7) -> Field:
    """Fit a field by gradient steps on sequences joined from stretches of labelled texts."""
    rng, kinds = np.random.default_rng(seed), sorted(set(labels))
    data, bounds = string_bytes(pa.array(texts))
    whole, strings, inside, words_of = features(Texts(np.arange(len(texts)), data, bounds))
    truth = np.repeat([kinds.index(label) for label in labels], np.diff(words_of))
    # Stretches of 4 to 40 words, shuffled, make up the training sequences.
    cuts = np.cumsum(rng.integers(4, 41, len(truth) // 4 + 1))
    cuts = np.unique(np.r_[0, cuts[cuts < len(truth)], words_of[:-1][words_of[:-1] < len(truth)]])
    parts = np.split(np.arange(len(truth)), cuts[1:])
    weights, moves = np.zeros((1 << HASH_BITS, len(kinds))), np.zeros((len(kinds), len(kinds)))
    seen, seen_moves = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    for _ in range(ROUNDS):
        order = np.concatenate([parts[i] for i in rng.permutation(len(parts))]) if len(truth) else truth
        for low in range(0, len(order), BATCH * SEQUENCE):
            word = order[low : low + BATCH * SEQUENCE]
            size = inside[word, 1] - inside[word, 0]
            string = strings[np.arange(size.sum()) + np.repeat(inside[word, 0] - np.cumsum(size) + size, size)]
            slot = np.r_[whole[word].ravel(), string]
            owner = np.r_[np.repeat(np.arange(len(word)), whole.shape[1]), np.repeat(np.arange(len(word)), size)]
            score = np.stack([np.bincount(owner, weights[slot, k], len(word)) for k in range(len(kinds))], 1)
            ends = np.r_[np.arange(0, len(word), SEQUENCE), len(word)]
            past, known = forward_backward(score, ends, moves)
            joined = np.setdiff1d(np.arange(1, len(word)), ends)
            # How probable each transition is: the label before, given the one after and the words up to there.
            before, across = past[joined - 1], np.exp(moves)
            expected = across * (before.T @ (known[joined] / (before @ across)))
            actual = np.zeros_like(moves)
            np.add.at(actual, (truth[word][joined - 1], truth[word][joined]), 1)
            off = -known
            off[np.arange(len(word)), truth[word]] += 1
            used, place = np.unique(slot, return_inverse=True)
            step = np.stack([np.bincount(place, off[owner, k], len(used)) for k in range(len(kinds))], 1)
            seen[used] += step * step
            weights[used] += 0.2 * step / np.sqrt(seen[used])
            change = (actual - expected) / max(1, len(joined))
            seen_moves += change * change
            moves += 0.2 * change / np.sqrt(seen_moves)
    return Field(kinds, weights.astype(np.float32), moves)


def spread_stretches(text: Column) -> Column:
    """A text, or ``SAMPLE_STRETCHES`` stretches from all over it if it is longer than these."""
    gap = (F.length(text) - STRETCH_CHARACTERS) / (SAMPLE_STRETCHES - 1)
    places = F.array(*(F.lit(i) for i in range(SAMPLE_STRETCHES)))
    parts = F.transform(places, lambda i: F.substring(text, (i * gap).cast("int") + 1, F.lit(STRETCH_CHARACTERS)))
    return F.when(F.length(text) <= SAMPLE_STRETCHES * STRETCH_CHARACTERS, text).otherwise(F.array_join(parts, " "))


def labelled_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """About ``SAMPLE_TEXTS`` texts of each language, chosen by a hash of their ids, outside the held-out fold."""
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text").where(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    # Counting leaves the texts unread.
    counts = labelled.groupBy("lang").count().collect()
    shares = docs.sparkSession.createDataFrame([(r["lang"], SAMPLE_TEXTS / r["count"]) for r in counts], "lang string, share double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    picked = labelled.join(F.broadcast(shares), "lang").where((chance < F.col("share")) & F.col("text").rlike(r"\p{L}"))
    picked = picked.orderBy("doc_id").limit(2 * SAMPLE_TEXTS * max(1, len(counts)))
    return [tuple(r) for r in picked.select("lang", spread_stretches(F.col("text"))).collect()]


def _labelled(docs: DataFrame) -> DataFrame:
    """Each document's ``lang_pred``, ``score`` and ``certainty``, see :func:`languages` and :func:`certainties`."""
    sample = labelled_sample(docs)
    field = fit_field([text for _, text in sample], [lang for lang, _ in sample]) if sample else None
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def label(parts: list[Texts], field: Field) -> pa.RecordBatch:
        scores, bounds = word_emissions(parts, field.weights)
        sizes = np.diff(bounds)
        # With many labels, longer stretches keep the matrices that link them as small as the scores.
        known = marginals(scores, bounds, field.moves, max(STRETCH, len(field.labels)))
        sums = sums_before(np.c_[known, known.max(1)])
        mean = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes, 1)[:, None]
        mean, certainty = mean[:, :-1], mean[:, -1]
        best = mean.argmax(1)
        # "Unknown" can be a label among others; alone it says nothing about a text.
        named = np.array([name != UNKNOWN or len(field.labels) == 1 for name in field.labels])
        letter = np.array([bool(_LETTER.search(p.text(i).decode("utf-8", "replace"))) for p in parts for i in range(len(p.ids))])
        return pa.RecordBatch.from_pydict({
            "doc_id": np.concatenate([p.ids for p in parts]),
            "lang_pred": [field.labels[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), letter.tolist())],
            "score": np.where(letter, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0),
            "certainty": np.where(letter & named[best], np.clip(certainty, 0, 1), 0.0),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value or Field([UNKNOWN], np.zeros((1 << HASH_BITS, 1), np.float32), np.zeros((1, 1)))
        parts, size = [], 0
        for texts in slices(batches):
            parts.append(texts)
            size += len(texts.data)
            if size * len(field.labels) >= LABEL_BYTES * FEW_LABELS or size >= LABEL_BYTES:
                yield label(parts, field)
                parts, size = [], 0
        if parts:
            yield label(parts, field)

    return documents(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, certainty double")


def languages(docs: DataFrame) -> DataFrame:
    """Each document's ``held_out``, ``lang_pred`` and ``score``, the mean probability of that language over its words.

    The field learns from ``lang`` where it is given and the document isn't
    held out; a prediction uses the text alone. Texts that are null or have no
    letter are ``und`` with score 0, as are all if nothing is labelled. Rows
    without a ``doc_id`` are left out.
    """
    found = _labelled(docs)
    score = F.when(F.col("lang_pred") == UNKNOWN, 0.0).otherwise(F.col("score"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", score.alias("score"))


def certainties(docs: DataFrame) -> DataFrame:
    """Each document's ``certainty``: how probable each word's own best language is, as a mean over its words.

    A clean text that mixes languages is as certain as one in a single
    language. Texts that are null, have no letter or are most probably ``und``
    have 0. If nothing is labelled, all texts with letters have 1.
    """
    return _labelled(docs).select("doc_id", "certainty")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``."""
    return languages(spark.read.parquet(f"{folder}/documents.parquet"))
