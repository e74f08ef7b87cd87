"""Exact encoding and decoding with a merge-type (BPE) sentencepiece model.

A text is cut where no piece of the vocabulary could join two characters, such as between a
word and a full stop, so that equal words are encoded once.  Each part is encoded by
backtracking: take the longest piece at a position, as an Aho-Corasick automaton finds it;
keep it if merging it anew with the piece before gives these two pieces again; else try the
next shorter one, and step back where none fits, remembering the positions that failed.
Characters outside the vocabulary become byte pieces.

The model must mark spaces, add one in front and leave the text otherwise unchanged.  A null
or empty text has the end id only.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text import map_texts, read

SPACE = "▁"
# Parts and piece pairs that a worker remembers, at most; then it starts anew.
REMEMBERED = 400_000
# Longer parts hardly recur.
LONGEST_REMEMBERED = 40


class Pieces:
    """Vocabulary of one model, with what encoding looks up in it."""

    def __init__(self, model: bytes):
        # The library only reads the file here; encoding and decoding are done below.
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.end = vocabulary.eos_id()
        self.text = vocabulary.id_to_piece(list(ids))
        byte = {i for i in ids if vocabulary.is_byte(i)}
        normal = [i for i in ids if i not in byte and not vocabulary.is_control(i) and not vocabulary.is_unknown(i)]
        self.bytes = {int(self.text[i][3:5], 16): i for i in byte}
        self.id = {self.text[i]: i for i in normal}
        self.score = {self.text[i]: vocabulary.get_score(i) for i in normal}
        self.surface = [b""] * len(ids)
        for piece, i in self.id.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.surface[vocabulary.unk_id()] = " ⁇ ".encode()
        self.is_byte = byte
        # Pieces that merging can reach; the longest shorter one that starts each.
        self.reachable = {p for p in self.id if len(p) == 1 or self.merged(p) == [p]}
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.reachable), "") for p in self.reachable}
        self.starts = ahocorasick.Automaton()
        for p in self.reachable:
            self.starts.add_word(p[::-1], p)
        self.starts.make_automaton()
        self.part = self._part_pattern()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}

    def _part_pattern(self) -> re.Pattern:
        """Parts are spaces with either letters or other characters behind them; letters that
        some piece joins to another character count as other characters."""
        letter, joined, before = re.compile(r"[^\W\d_]"), set(), -1
        while len(joined) > before:
            before = len(joined)
            for p in self.id:
                plain = p.lstrip(SPACE)
                kinds = [bool(letter.match(c)) and c not in joined for c in plain]
                if len(set(kinds)) > 1:
                    joined.update(c for c, kind in zip(plain, kinds, strict=True) if kind)
                if SPACE in plain:
                    joined.update(plain)
        also = "".join(map(re.escape, sorted(joined)))
        other = rf"[\W\d_{also}]" if SPACE in joined else rf"(?:(?!{SPACE})[\W\d_{also}])"
        return re.compile(rf"{SPACE}*(?:[^\W\d_{also}]+|{other}+)|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored first and the leftmost of equals, to the end."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[pair] = self.merged(left + right) == [left, right]
        return known

    def _backtracked(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        size = len(text)
        longest = [""] * size
        for last, piece in self.starts.iter(text[::-1]):
            if len(piece) > len(longest[size - 1 - last]):
                longest[size - 1 - last] = piece
        failed = bytearray(size + 1)
        pieces: list[str] = []
        at, piece = 0, longest[0]
        while at < size:
            while piece and (failed[at + len(piece)] or pieces and not self.compatible(pieces[-1], piece)):
                piece = self.shorter[piece]
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = longest[at] if at < size else ""
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
        return pieces

    def _part(self, part: str) -> bytes:
        """Ids of one part as 32-bit integers."""
        ids: list[int] = []
        run = ""
        for c in [*part, None]:
            if c in self.id:
                run += c
                continue
            if run:
                ids += [self.id[p] for p in self._backtracked(run)]
                run = ""
            if c is not None:
                ids += [self.bytes[b] for b in c.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with the end id, as 32-bit integers."""
        found = []
        for part in self.part.findall((" " + text).replace(" ", SPACE)) if text else ():
            ids = self.parts.get(part)
            if ids is None:
                ids = self._part(part)
                if len(part) <= LONGEST_REMEMBERED:
                    if len(self.parts) >= REMEMBERED:
                        self.parts.clear()
                    self.parts[part] = ids
            found.append(ids)
        found.append(np.int32(self.end).tobytes())
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """Text of any ids; bytes that are no UTF-8 become replacement characters."""
        joined = b"".join(map(self.surface.__getitem__, ids))
        try:
            text = joined.decode()
        except UnicodeDecodeError:
            text = "".join(self._loose(ids))
        first = next((i for i in ids if self.surface[i]), self.end)
        return text[1:] if self.text[first].startswith(SPACE) else text

    def _loose(self, ids: list[int]):
        run = b""
        for i in [*ids, None]:
            if i in self.is_byte:
                run += self.surface[i]
                continue
            while run:
                size = next((n for n in range(1, 5) if _valid(run[:n])), 0)
                yield run[:size].decode() if size else "�"
                run = run[size or 1 :]
            if i is not None:
                yield self.surface[i].decode()


def _valid(character: bytes) -> bool:
    try:
        return len(character.decode()) == 1
    except UnicodeDecodeError:
        return False


@lru_cache(2)
def pieces(model: bytes) -> Pieces:
    """Each Python worker builds a model's tables once."""
    return Pieces(model)


def encoded(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ``ids`` of its text and the text ``decoded`` from them, one row for each
    row of ``docs``.  The driver reads the model file and sends it to the executors."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(texts: list[str]) -> dict:
        of = pieces(model.value)
        ids = [of.encode(t) for t in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return {
            "ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)),
            "decoded": pa.array([of.decode(np.frombuffer(i, np.int32).tolist()) for i in ids], pa.string()),
        }

    return map_texts(docs, work, "ids array<int>, decoded string", key, text)


def digests(found: DataFrame, *more: str, key: str = "doc_id") -> DataFrame:
    """Number of ids of each encoded document, with digests of the ids and of the decoded text,
    by which two runs can be compared; then the columns named in ``more``."""
    return found.select(
        key,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return digests(encoded(read(spark, data_dir, "documents"), model_path()))
