"""SentencePiece token ids by best total score, also for giant documents.

A text's encoding is its segmentation into vocabulary pieces with the largest sum of
scores; characters without a piece fall back to bytes.  Decoding gives the text back.

A document is cut into chunks at fixed distances.  A piece may reach over a cut, by
less than the longest piece; how far is the state at that cut.  Each chunk yields a
matrix of the best scores from any state at its start to any state at its end.  These
matrices multiply associatively in (max, +), which fixes the best state at every cut,
and then each chunk finds its own pieces between its two states, independently.

No piece holds a space behind another character, so words are independent too: a chunk's
matrix only needs work in its first and last word, and frequent words are segmented once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.vocabulary import vocabulary_path
from moodlake.session import run_dir, write_stage
from moodlake.sources.tables import read_table

CHUNK = 1 << 16       # characters
FEW = 256             # texts encoded at a time
REMEMBERED = 200_000  # words a worker keeps; as many again, of which the unused are forgotten next
NONE = float("-inf")  # score of what is no piece
SPACE = "▁"      # stands for a space in the vocabulary
_WORD = re.compile(r" *[^ ]+| +")
_CUT = re.compile(r"(?<=[^ ])(?= )")


class Pieces(dict):
    """A vocabulary; as a mapping, the ids of a word as packed 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes, self.scores, self.surface = [0] * 256, {}, [b""] * len(model)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.surface[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(SPACE, " ")
                self.scores[text] = (model.get_score(i), i)
                self.surface[i] = text.encode()
        if any(_CUT.search(text) for text in self.scores):
            raise ValueError("the vocabulary has pieces that span words")
        self.reach = max(map(len, self.scores))
        self.older: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for text, (score, i) in self.scores.items():
            self.automaton.add_word(text, (len(text), score, i))
        self.automaton.make_automaton()
        self.unknown = min(score for score, _ in self.scores.values()) - 10

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or array("i", self.best(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def paths(self, text: str, end: int) -> tuple[list[float], list[tuple | None]]:
        """Best score of, and last piece in, each way to end at a position.

        Pieces start before ``end`` and may reach past it, as far as ``text`` goes.  They are
        (length, score, id), or None for a character without a piece.
        """
        best, pieces = [0.0] + [NONE] * len(text), [None] * (len(text) + 1)
        unknown, settled = self.unknown, 0
        for last, piece in self.automaton.iter(text):
            # Every character leads on, with or without a piece, so every position is reached.
            while settled < last:
                settled += 1
                if pieces[settled] is None and settled <= end:
                    best[settled] = best[settled - 1] + unknown
            start = last + 1 - piece[0]
            if start < end:
                score = best[start] + piece[1]
                if score > best[last + 1]:
                    best[last + 1], pieces[last + 1] = score, piece
        for j in range(settled + 1, end + 1):
            if pieces[j] is None:
                best[j] = best[j - 1] + unknown
        return best, pieces

    def best(self, text: str) -> list[int]:
        """Ids of the best segmentation of a text."""
        _, pieces = self.paths(text, len(text))
        ids, end = [], len(text)
        while end:
            if piece := pieces[end]:
                ids.append(piece[2])
                end -= piece[0]
            else:
                end -= 1
                ids += [self.bytes[b] for b in reversed(text[end].encode("utf-8", "surrogatepass"))]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _WORD.findall(text)))

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from each state at the start of a chunk to each state at its end.

        ``text`` goes on behind the chunk's ``size`` characters as far as a piece can reach.
        """
        states = self.reach
        matrix = np.full((states, states), -np.inf)
        cuts = [m.start() for m in _CUT.finditer(text, 0, size)]

        def leave(begin: int) -> np.ndarray:
            best, _ = self.paths(text[begin:size + states - 1], size - begin)
            out = np.full(states, -np.inf)
            ends = best[size - begin:]
            out[:len(ends)] = ends
            return out

        if not cuts:
            for state in range(states):
                if state < size:
                    matrix[state] = leave(state)
                else:   # one piece covers the whole chunk
                    matrix[state, state - size] = 0
            return matrix
        # All paths meet at each cut, so the words between the first and last add a constant.
        last = leave(cuts[-1])
        for state in range(min(states, cuts[0] + 1)):
            head = text[state:cuts[0]]
            matrix[state] = last + self.paths(head, len(head))[0][-1]
        return matrix


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The worker's copy of a vocabulary."""
    return Pieces(path)


def _visible(text: str | None) -> str:
    """The text behind one space, as pieces see it."""
    return " " + (text or "")


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every cut of a document, its start and end included."""
    reached = [np.full(len(matrices[0]), -np.inf)]
    reached[0][0] = 0
    for matrix in matrices:
        score = (reached[-1][:, None] + matrix).max(axis=0)
        reached.append(score - score.max())
    states = [0]
    for matrix, before in zip(reversed(matrices), reversed(reached[:-1])):
        states.append(int((before + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, chunk, ids, restored): token ids of each chunk of each document.

    ``docs`` needs ``doc_id`` (unique) and ``text``.  Every document has at least
    one chunk; NULL counts as empty, and an empty text is the one space that all texts
    are given in front.  ``restored`` tells whether decoding gives the chunk back.
    """
    folder = run_dir(docs.sparkSession, "pieces")
    giant = F.coalesce(F.length("text"), F.lit(0)) >= CHUNK

    def tokens(text: str) -> dict:
        known = pieces(vocabulary)
        ids = np.frombuffer(known.encode(text), "<i4")
        return {"ids": ids, "restored": decode_ids(known, ids) == text}

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FEW):
                some = batch.slice(start, FEW)
                rows = [tokens(_visible(t)) for t in some.column("text").to_pylist()]
                ids = [r["ids"] for r in rows]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array([r["restored"] for r in rows]),
                     some.column("doc_id").cast(pa.int64()), pa.array(np.zeros(len(rows), np.int32))],
                    ["ids", "restored", "doc_id", "chunk"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = pieces(vocabulary).reach
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], map(_visible, batch["text"])):
                for number, start in enumerate(range(0, len(text), CHUNK)):
                    yield pd.DataFrame({"doc_id": [doc_id], "chunk": [number],
                                        "size": [min(CHUNK, len(text) - start)],
                                        "part": [text[start:start + CHUNK + reach - 1]]})

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [pieces(vocabulary).transfer(p, s).tobytes() for p, s in zip(batch["part"], batch["size"])]
            yield batch[["doc_id", "chunk"]].assign(matrix=matrices)

    def choose(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("chunk")
        matrices = [np.frombuffer(m).reshape(int((len(m) // 8) ** 0.5), -1) for m in chunks["matrix"]]
        states = best_states(matrices)
        return chunks[["doc_id", "chunk"]].assign(enter=states[:-1], leave=states[1:])

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [tokens(r.part[r.enter:r.size + r.leave]) for r in batch.itertuples()]
            yield pd.DataFrame(rows, columns=["ids", "restored"]).assign(
                doc_id=batch["doc_id"].to_numpy(), chunk=batch["chunk"].to_numpy())

    result = "ids array<int>, restored boolean, doc_id long, chunk int"
    texts = docs.select("doc_id", "text")
    chunks = write_stage(texts.where(giant).mapInPandas(cut, "doc_id long, chunk int, size int, part string")
                         .repartition("doc_id", "chunk"), f"{folder}/chunks")
    states = (chunks.mapInPandas(transfer, "doc_id long, chunk int, matrix binary").groupBy("doc_id")
              .applyInPandas(choose, "doc_id long, chunk int, enter int, leave int"))
    encoded = chunks.join(states, ["doc_id", "chunk"]).mapInPandas(between, result)
    return (texts.where(~giant).mapInArrow(whole, result).unionByName(encoded)
            .select("doc_id", "chunk", "ids", "restored"))


def decode_ids(known: Pieces, ids: np.ndarray) -> str:
    """The text of token ids, with the space that stands before every document."""
    return b"".join(map(known.surface.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) of encoded documents; a document's chunks are joined in order."""
    text = F.pandas_udf(lambda ids: ids.map(lambda i: decode_ids(pieces(vocabulary), i)), "string")
    parts = encoded.select("doc_id", F.struct("chunk", text("ids").alias("text")).alias("part"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]), "")
    return parts.groupBy("doc_id").agg(whole.alias("text")).withColumn(
        "text", F.substring("text", F.lit(2), F.length("text")))


def run_encode(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the whole ``documents`` table, each chunk decoded as a check."""
    return encode(read_table(spark, root, "documents"), vocabulary_path("piece_bpe_32k.model"))
