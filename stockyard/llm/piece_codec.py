"""Encodes texts as SentencePiece ids by a streaming search, and decodes them.

In a unigram vocabulary the best split of a text maximises the sum of its pieces' scores.
In a byte-pair vocabulary the scores are ranks: neighbours merge into pieces, the best
first. The search reads the text once and keeps a state only for as many positions as the
longest piece has characters. As soon as the paths back from all of them meet at one
boundary, the ids before it are final and leave the buffer, so memory does not grow with
the text.
"""

import functools
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
#: Spelling a character by its bytes costs this much more than the worst piece, for each byte.
BYTE_PENALTY = 10.0
#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 500_000
NEVER = float("-inf")


class PieceModel:
    """Pieces, scores and byte ids of a SentencePiece vocabulary with byte fallback."""

    #: The search's state before the first character.
    outset = 0.0

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces = pieces
        self.byte_ids = byte_ids
        self.longest = max(map(len, pieces), default=1)
        #: Every beginning of a piece, with score and id where it is a piece itself.
        self.beginnings = {piece[:n]: None for piece in pieces for n in range(1, len(piece))}
        self.beginnings |= {piece: (score, [i]) for piece, (i, score) in pieces.items()}
        self.byte_score = min((score for _, score in pieces.values()), default=0.0) - BYTE_PENALTY
        # No piece reaches over a line break, or over a space mark that follows another character,
        # unless the vocabulary has one that does: then the text is searched as a whole.
        apart = all(SPACE not in piece.lstrip(SPACE) and "\n" not in piece for piece in pieces)
        self.words = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else r"(?s).+")
        self.remembered: dict[str, bytes] = {}
        self.spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.items()}
        self.spelled |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}

    def search(self, text: str) -> Iterator[list[int]]:
        """Runs of final ids of ``text``, whose spaces are space marks.

        Of splits with equal scores, the one whose last piece is longest wins, and so on
        towards the front.
        """
        size = len(text)
        best, back = {0: self.outset}, {}  # open end: its state; boundary: the one before it and the ids between
        final, check = 0, 2 * self.longest
        for start in range(size):
            self._extend(text, start, best, back)
            if start - final >= check or start + 1 == size:
                boundary = self._meeting(best, back)
                if boundary > final:
                    yield self._path(back, final, boundary)
                    back = {end: step for end, step in back.items() if end > boundary}
                    final = boundary
                # A run such as one repeated letter may keep its paths apart; look again when it has doubled.
                check = max(2 * self.longest, 2 * (start - final))

    def _extend(self, text: str, start: int, best: dict, back: dict) -> None:
        """Takes every piece that begins at ``start`` and gives its end a better score."""
        beginnings, size, score, end = self.beginnings, len(text), best.pop(start), start + 1
        if not beginnings.get(text[start]):
            ids = self._spell(text[start])
            if (total := score + self.byte_score * len(ids)) > best.get(end, NEVER):
                best[end], back[end] = total, (start, ids)
        while end <= size and (known := beginnings.get(text[start:end], NEVER)) != NEVER:
            if known and (total := score + known[0]) > best.get(end, NEVER):
                best[end], back[end] = total, (start, known[1])
            end += 1

    def _spell(self, character: str) -> list[int]:
        return [self.byte_ids[byte] for byte in character.encode("utf-8", "replace")]

    @staticmethod
    def _meeting(best: dict, back: dict) -> int:
        """The last boundary on the way back from every open end."""
        ends = set(best)
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(back[last][0] if last in back else last)
        return ends.pop()

    @staticmethod
    def _path(back: dict, final: int, boundary: int) -> list[int]:
        runs = []
        while boundary > final:
            boundary, ids = back[boundary]
            runs.append(ids)
        return [i for ids in reversed(runs) for i in ids]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``, which begins as if after a space."""
        found = []
        for part in text.split(SPACE):  # a space mark that is part of the text is spelled by its bytes
            found.append(b"".join(map(self._word, self.words.findall((part if found else " " + part).replace(" ", SPACE)))))
        mark = np.array([self.byte_ids[byte] for byte in SPACE.encode()], "<u4").tobytes()
        return mark.join(found)

    def _word(self, word: str) -> bytes:
        ids = self.remembered.get(word)
        if ids is None:
            ids = np.array([i for run in self.search(word) for i in run], "<u4").tobytes()
            if len(word) <= 4 * self.longest:
                if len(self.remembered) >= REMEMBERED_WORDS:
                    self.remembered.clear()
                self.remembered[word] = ids
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; the exact inverse of ``encode``."""
        text = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


class MergeModel(PieceModel):
    """A byte-pair vocabulary: of all neighbours that make a piece, those with the best score merge first.

    Of equal scores, the leftmost merges. Pieces next to each other in a text are those
    that stay apart when they are merged alone, so every boundary has one piece that ends
    there, and a long text can be searched from its start like any other.
    """

    #: Here the state is the piece before a boundary.
    outset = ""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        super().__init__(pieces, byte_ids)
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.apart = functools.lru_cache(REMEMBERED_WORDS)(self._apart)

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text``, and its characters that are in none; the time grows with the square of its length."""
        parts, score = list(text), self.scores.get
        pairs = [score(left + right, NEVER) for left, right in pairwise(parts)]
        while pairs and (best := max(pairs)) != NEVER:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def search(self, text: str) -> Iterator[list[int]]:
        """Runs of final ids of ``text``, whose spaces are space marks."""
        if len(text) > 4 * self.longest:
            yield from super().search(text)
        else:
            yield from map(self._ids, self.merge(text))

    def _ids(self, part: str) -> list[int]:
        known = self.pieces.get(part)
        return [known[0]] if known else self._spell(part)

    def _apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def _extend(self, text: str, start: int, best: dict, back: dict) -> None:
        """Takes every piece that begins at ``start`` and stays apart from the one before it."""
        left = best.pop(start)
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            part = text[start:end]
            if end > start + 1 and part not in self.beginnings:
                break
            if end not in best and (end == start + 1 or part in self.scores) and self.apart(left, part):
                best[end], back[end] = part, (start, self._ids(part))


@functools.cache
def piece_model(path: str) -> PieceModel:
    """The pieces of a SentencePiece model file, without its control symbols."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    trained = ModelProto.FromString(model.serialized_model_proto()).trainer_spec
    kind = MergeModel if trained.model_type == trained.BPE else PieceModel
    return kind({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, byte_ids)


def encode_pieces(text: Column, model: str) -> Column:
    """Ids of ``text`` as unsigned little-endian 32-bit numbers; null stays null.

    ``model`` is the SentencePiece vocabulary's file on every worker. An empty text
    gives the single id of the space that precedes every text.
    """
    return F.udf(lambda t: None if t is None else piece_model(model).encode(t), "binary", useArrow=False)(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text whose ids ``encode_pieces`` gave; null stays null."""
    return F.udf(lambda i: None if i is None else piece_model(model).decode(i), "string", useArrow=False)(ids)
