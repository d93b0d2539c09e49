"""Identify the language of whole texts.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; a forward pass over its letters
sums the probabilities of all of them, and a text scores the product over its
words.  The language with the highest score is predicted.

Words repeat, so each Python worker scores a word once and then looks it up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.tokens import tokenizer_path

#: The vocabulary's mark for the start of a word.
START = "▁"
#: Longer words are scored in stretches of so many characters, so that products stay in range.
STRETCH = 40
#: Scored words kept per worker, to bound its memory.
KEPT_WORDS = 300_000
#: Multiplier of the hash of letters, and leading bits by which hashes are looked up.
FACTOR, LEADING = 0x9E3779B97F4A7C15, 20
UNKNOWN = "und"
#: Bytes of letters, and of all characters beyond ASCII, stay; others part words.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


@dataclass(frozen=True)
class Model:
    """Piece counts by language, of all pieces of the vocabulary file ``vocabulary``."""

    vocabulary: str
    languages: tuple[str, ...]
    counts: bytes  # float64, a row for each piece and a column for each language


@lru_cache(maxsize=1)
def _pieces(vocabulary: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(vocabulary))


def train(labelled: DataFrame, vocabulary: str, sample_rows: int = 4000) -> Model:
    """Learn piece probabilities from ``text`` and ``lang`` of labelled documents.

    At most ``sample_rows`` rows are used, those whose ``doc_id`` has the
    smallest hash, so the choice does not depend on their order.  Rows with a
    null in one of the three columns teach nothing.
    """
    rows = labelled.select("doc_id", "text", "lang", F.xxhash64("doc_id").alias("h")).dropna()
    last = rows.select("h").orderBy("h").limit(sample_rows).agg(F.max("h")).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _pieces(vocabulary).encode
        for batch in batches:
            counts: Counter = Counter()
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.update((lang, piece) for piece in encode(text.lower(), num_threads=1))
            keys = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "piece", "n"],
            )

    sample = rows.where(F.col("h") <= F.lit(last)).select("text", "lang")
    # At most a row for each piece and language.
    found = sample.mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = tuple(sorted({r.lang for r in found}))
    counts = np.zeros((_pieces(vocabulary).get_piece_size(), len(languages)))
    for r in found:
        counts[r.piece, languages.index(r.lang)] = r.n
    return Model(vocabulary, languages, counts.tobytes())


class Scorer:
    """Log probabilities of words in each language."""

    def __init__(self, model: Model, smoothing: float = 0.1):
        pieces = _pieces(model.vocabulary)
        counts = np.frombuffer(model.counts).reshape(-1, len(model.languages)) + smoothing
        chance = counts / counts.sum(0)
        self.pieces = {pieces.id_to_piece(i): i for i in range(len(counts)) if not pieces.is_control(i) and not pieces.is_byte(i)}
        # The last row is for a letter that is no piece: the same in all languages.
        self.chance = np.vstack([chance, np.full(len(model.languages), chance.min())])
        # Every start of a piece by its hash, with the piece or -1, so that a search stops where no piece goes on.
        starts = {piece[:n]: -1 for piece in self.pieces for n in range(1, len(piece) + 1)} | self.pieces
        hashes = np.array([self.hash(start) for start in starts], np.uint64)
        order = np.argsort(hashes)
        # The largest hash ends the table, so that a search always stops.
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.found = np.append(np.array(list(starts.values()))[order], -2)
        # Hashes are looked up from the first one with the same leading bits.
        self.first = np.searchsorted(self.hashes >> np.uint64(64 - LEADING), np.arange(1 << LEADING).astype(np.uint64))
        self.words: dict[bytes, int] = {}
        self.scores = np.zeros((KEPT_WORDS, len(model.languages)))

    @staticmethod
    def hash(text: str) -> int:
        out = 0
        for letter in text:
            out = ((out ^ ord(letter)) * FACTOR) % 2**64
        return out

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, -1 where one only starts so, -2 where none does."""
        at = self.first[hashes >> np.uint64(64 - LEADING)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):  # few, as hardly any two share their leading bits
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return np.where(self.hashes[at] == hashes, self.found[at], -2)

    def segments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word, start, end and piece of every piece in the words, ordered by end."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = sizes[word] - place
        on, hashes, n = np.arange(len(letters)), np.zeros(len(letters), np.uint64), 0
        parts = []
        while len(on):
            hashes = (hashes ^ letters[on + n]) * np.uint64(FACTOR)
            n += 1
            piece = self.lookup(hashes)
            if n == 1:
                single = np.where(piece < 0, len(self.chance) - 1, piece)
                parts.append((on, place[on] + 1, single))
            else:
                parts.append((on[piece >= 0], place[on[piece >= 0]] + n, piece[piece >= 0]))
            go = (piece > -2) & (left[on] > n)
            on, hashes = on[go], hashes[go]
        at, end, piece = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(end.astype(np.int8), kind="stable")
        at, end, piece = at[order], end[order], piece[order]
        return word[at], place[at], end, piece

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word (at most STRETCH characters)."""
        word, start, end, piece = self.segments(words)
        total = np.zeros((STRETCH + 1, len(words), self.chance.shape[1]))
        total[0] = 1
        edges = np.searchsorted(end, np.arange(STRETCH + 2))
        for j in range(1, STRETCH + 1):
            part = slice(edges[j], edges[j + 1])
            if part.start < part.stop:
                ways = total[start[part], word[part]] * self.chance[piece[part]]
                for c in range(ways.shape[1]):
                    total[j, :, c] = np.bincount(word[part], weights=ways[:, c], minlength=len(words))
        return np.log(total[[len(w) for w in words], np.arange(len(words))])

    def learn(self, words: set[bytes]) -> None:
        """Score the words that are not known yet."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > len(self.scores):
            self.words.clear()
            new = list(words)
            if len(new) > len(self.scores):
                self.scores = np.zeros((len(new), self.scores.shape[1]))
        for at in range(0, len(new), 4096):
            part = new[at : at + 4096]
            marked = [START + w.decode(errors="replace") for w in part]
            stretches = [(k, w[i : i + STRETCH]) for k, w in enumerate(marked) for i in range(0, len(w), STRETCH)]
            owner = np.array([k for k, _ in stretches])
            logs = np.vstack([self.forward([s for _, s in stretches[i : i + 8192]]) for i in range(0, len(stretches), 8192)])
            first = len(self.words)
            self.scores[first : first + len(part)] = np.add.reduceat(logs, np.flatnonzero(np.diff(owner, prepend=-1)))
            self.words.update(zip(part, range(first, first + len(part))))

    def text(self, words: list[bytes]) -> np.ndarray:
        """Log probability of a text's words in each language."""
        index = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        return sum((self.scores[index[i : i + 65536]].sum(0) for i in range(0, len(index), 65536)), np.zeros(self.scores.shape[1]))


@lru_cache(maxsize=1)
def _scorer(model: Model) -> Scorer:
    return Scorer(model)


def _predict(texts: pa.Array, model: Model) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    langs, scores = [], []
    scorer = _scorer(model) if model.languages else None
    # A few hundred texts at a time bound the words in memory.
    for at in range(0, len(texts), 256):
        part = texts.slice(at, 256).to_pylist()
        split = [t.lower().encode().translate(LETTERS).split() if t and scorer and any(map(str.isalpha, t)) else None for t in part]
        if scorer:
            scorer.learn(set().union(*(w for w in split if w)))
        for words in split:
            if not words:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            logs = scorer.text(words)
            best = int(logs.argmax())
            langs.append(model.languages[best])
            scores.append(float(1 / np.exp(logs - logs[best]).sum()))
    return langs, scores


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row.

    ``score`` is the probability of the predicted language, all being equally
    likely before the text is read; on a tie the first in alphabetical order
    wins.  A text that is null or has no letter gets 'und' with score 0, and
    so does every text when nothing was learnt.  Repeated rows get the same
    result, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = _predict(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unidentified(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` without those whose language is 'und'; all their columns stay.

    When nothing was learnt, only those go whose text is null or has no letter.
    """
    place = documents.columns.index("text")

    def told(texts: pa.Array) -> list[bool]:
        if model.languages:
            return [lang != UNKNOWN for lang in _predict(texts, model)[0]]
        return [any(map(str.isalpha, t.as_py() or "")) for t in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(told(batch.column(place)), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
