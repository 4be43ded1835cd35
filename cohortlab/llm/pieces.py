"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer reads a normalised text and writes pieces. It is in the state of
the piece written last, so that an arc can cost nothing where byte-pair merging
leaves the two pieces side by side, and infinitely much where it would have
joined across them. Exactly one path through a text then has a finite cost: the
pieces that SentencePiece gives. Characters outside the vocabulary are written
as bytes.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import map_batches, read_table, texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Words that one worker process remembers: the first it meets, so the common ones.
REMEMBERED = 500_000


class Transducer(dict):
    """Pieces of words, for byte-pair models with byte fallback that keep white space.

    As a dictionary it maps words, without the space before them, to the
    little-endian 16-bit ids of their pieces.
    """

    def __init__(self, path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = model.id_to_piece(list(range(size)))
        self.byte = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.runs = {len(names[i]): i for i in plain if set(names[i]) == {SPACE}}
        self.ids = {names[i]: i for i in plain if not names[i].startswith(SPACE * 2)}
        # Merging order: the better its score, the earlier a piece is made.
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.halves = {piece: self._last_join(piece) for piece in self.ids if len(piece) > 1}
        for piece in [p for p, halves in self.halves.items() if not halves]:
            del self.ids[piece]
        self.prefixes = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.stable: dict[tuple[str, str], bool] = {}
        self.written = [names[i].replace(SPACE, " ").encode() for i in range(size)]
        for value, i in self.byte.items():
            self.written[i] = bytes([value])

    def _last_join(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to make this one; None where merging never makes it."""
        parts = list(piece)
        while len(parts) > 2:
            order, at = min((self.order.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if order == float("inf"):
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _keeps_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two adjacent pieces as they are."""
        # Go back in time: undo whichever of the two pieces was made later, until both are single characters.
        left_end = right_end = float("inf")
        while True:
            joined = self.order.get(left + right)
            if joined is not None and joined < left_end and joined <= right_end:
                return False
            undo_left = len(left) > 1 and (len(right) == 1 or self.order[left] >= self.order[right])
            if undo_left:
                left_end, left = self.order[left], self.halves[left][1]
            elif len(right) > 1:
                right_end, right = self.order[right], self.halves[right][0]
            else:
                return True

    def _path(self, word: str) -> list[str]:
        """The pieces on the one path of finite cost."""
        ids, prefixes, stable = self.ids, self.prefixes, self.stable
        last = [""] * (len(word) + 1)
        for start in range(len(word)):
            before = last[start]
            free = before not in ids
            end = start + 1
            piece = word[start]
            if piece not in ids:
                last[end] = piece
                continue
            while piece in prefixes:
                if piece in ids:
                    apart = free or stable.get((before, piece))
                    if apart is None:
                        apart = stable[before, piece] = self._keeps_apart(before, piece)
                    if apart:
                        last[end] = piece
                end += 1
                if end > len(word):
                    break
                piece = word[start:end]
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("H")
        for piece in self._path(SPACE + word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte[b] for b in piece.encode("utf-8", "surrogatepass"))
        if len(self) < REMEMBERED:
            self[word] = ids.tobytes()
        return ids.tobytes()

    def _run(self, spaces: int) -> list[int]:
        longest = max(self.runs)
        rest = spaces % longest
        return [self.runs[longest]] * (spaces // longest) + ([self.runs[rest]] if rest else [])

    def encode(self, text: str) -> bytes:
        """The ids of a text's pieces."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return b"".join(map(self.__getitem__, words))
        out, spaces, alone = [], 0, array("H", [self.runs[1]]).tobytes()
        for word in words:
            if not word:
                spaces += 1
                continue
            ids = self[word]
            if spaces and ids.startswith(alone):
                spaces, ids = spaces + 1, ids[2:]
            out += [array("H", self._run(spaces)).tobytes(), ids]
            spaces = 0
        return b"".join([*out, array("H", self._run(spaces)).tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.written.__getitem__, array("H", ids))).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def load_transducer(path: str) -> Transducer:
    return Transducer(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 16-bit piece ids) of every row; a missing text counts as empty, without pieces."""

    def encode(batch) -> dict:
        transducer = load_transducer(model)
        return {"doc_id": batch["doc_id"], "ids": [transducer.encode(t) for t in batch["text"].to_pylist()]}

    return map_batches(texts(docs, F.col("doc_id").cast("long").alias("doc_id")), encode, "doc_id bigint, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of `encode_pieces` with the text that their ids stand for; missing ids stand for the empty text."""

    def decode(batch) -> dict:
        transducer = load_transducer(model)
        ids = batch["ids"].to_pylist()
        return {"doc_id": batch["doc_id"], "ids": ids, "text": [transducer.decode(i or b"") for i in ids]}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids binary, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, as their number and checksum, and the digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", (F.length("ids") / 2).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), F.md5("text").alias("text_md5"))
