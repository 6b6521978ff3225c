"""SentencePiece encoding and decoding of whole columns.

A text is segmented into the pieces with the highest sum of scores.  No piece
crosses from text into a following space, so each distinct word, with the
spaces before it, is segmented once.  Words of equal length advance together:
at each character the scores of all pieces that could end there are compared
for all words at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docferry.llm.rows import text_of
from docferry.llm.words import mixed, ragged, slices, strings, text_bytes

MARK = "▁"
#: A character without a piece scores this much less than the worst piece, and
#: is written as its bytes.
UNKNOWN_PENALTY = 10.0
_CELLS = 1 << 20
#: Words of more characters are cut where that changes nothing.
LONG_WORD = 64
_LITERAL = np.uint64(1 << 32)


@dataclass
class Pieces:
    """A vocabulary as arrays, ready to be sent to executors."""

    keys: np.ndarray      # sorted hashes of the pieces' characters
    ids: np.ndarray       # the piece behind each key
    scores: np.ndarray    # its score
    longest: int          # characters in the longest piece
    byte_ids: np.ndarray  # the pieces that stand for single bytes
    flat: np.ndarray      # the bytes that each id decodes to, end to end
    offsets: np.ndarray

    @property
    def unknown(self) -> float:
        return float(self.scores.min()) - UNKNOWN_PENALTY


def load_pieces(model_file: str, by_rank: bool = True) -> Pieces:
    """Read a SentencePiece model that has byte pieces and no normalisation.

    With ``by_rank`` a piece scores minus the log of its place in the order of
    the model's scores.  That suits a model of merges, whose scores only say
    which merge came first.  Otherwise the model's scores count as they are.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    every = range(model.piece_size())
    text = [model.id_to_piece(i) for i in every]
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = {i: model.get_score(i) for i in plain}
    if by_rank:
        order = sorted(plain, key=lambda i: (-score[i], i))
        score = {i: -float(np.log(k + 2)) for k, i in enumerate(order)}
    keys = np.array([_key(np.array([[ord(c) for c in text[i]]], np.uint64)) for i in plain], np.uint64)
    order = np.argsort(keys)
    if len(np.unique(keys)) < len(keys):
        raise ValueError("two pieces share a hash")
    byte_ids = np.array([i for i in every if model.is_byte(i)], np.int32)
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte pieces")
    out = [text[i].replace(MARK, " ").encode() for i in every]
    for i in every:
        if model.is_control(i) or model.is_unknown(i):
            out[i] = b""
    for value, i in enumerate(byte_ids.tolist()):
        out[i] = bytes([value])
    return Pieces(keys[order], np.array(plain, np.int32)[order],
                  np.array([score[i] for i in plain], np.float32)[order], max(len(text[i]) for i in plain), byte_ids,
                  np.frombuffer(b"".join(out), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in out]))))


def _key(points: np.ndarray) -> np.uint64:
    value = np.zeros(len(points), np.uint64)
    for column in points.T:
        value = mixed(value + column + np.uint64(1))
    return value[0]


def segment(points: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best pieces of equally long words, a row of characters for each.

    Returns row, character and piece id of every piece in order; the id is -1
    for a character without a piece.
    """
    rows, length = points.shape
    reach = min(pieces.longest, length)
    # scores[n - 1][:, e]: of the piece of n characters that ends at e.
    scores = np.full((reach, rows, length), -np.inf, np.float32)
    found = np.full((reach, rows, length), -1, np.int32)
    hashes = np.zeros((rows, length), np.uint64)
    for n in range(1, reach + 1):
        hashes = mixed(hashes[:, :length - n + 1] + points[:, n - 1:] + np.uint64(1))
        place = np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)
        hit = pieces.keys[place] == hashes
        scores[n - 1, :, n - 1:] = np.where(hit, pieces.scores[place], -np.inf)
        found[n - 1, :, n - 1:] = np.where(hit, pieces.ids[place], -1)
    scores[0][found[0] < 0] = pieces.unknown
    best = np.full((reach + length, rows), -np.inf)
    best[reach - 1] = 0
    back = np.zeros((length, rows), np.int64)
    for end in range(length):
        # The longest piece comes first, so that it wins a tie.
        options = best[end:end + reach] + scores[::-1, :, end]
        choice = options.argmax(axis=0)
        best[end + reach] = options[choice, np.arange(rows)]
        back[end] = reach - choice
    row, end, steps = np.arange(rows), np.full(rows, length), []
    while len(row):
        taken = back[end - 1, row]
        steps.append((row, end - taken, found[taken - 1, row, end - 1]))
        end = end - taken
        row, end = row[end > 0], end[end > 0]
    row, start, piece = (np.concatenate(x) for x in zip(*steps))
    order = np.lexsort((start, row))
    return row[order], start[order], piece[order]


def cut_long_words(points: np.ndarray, begins: np.ndarray, sizes: np.ndarray,
                   pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, size and word of stretches that can be segmented on their own.

    Text without spaces is one long word.  Where no piece lies across two of its
    characters, every way to segment it has a border, so it can be cut there.
    """
    long = np.flatnonzero(sizes > LONG_WORD)
    if not len(long):
        return begins, sizes, np.arange(len(sizes))
    at = ragged(begins[long], sizes[long])
    own, hashes = points[at], np.zeros(len(at), np.uint64)
    across = np.zeros(len(at) + 1, np.int64)
    for n in range(1, min(pieces.longest, len(own)) + 1):
        hashes = mixed(hashes[:len(own) - n + 1] + own[n - 1:] + np.uint64(1))
        if n > 1:
            hit = np.flatnonzero(pieces.keys[np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)] == hashes)
            across[hit + 1] += 1
            across[hit + n] -= 1
    free = np.cumsum(across)[:-1] == 0
    free[np.cumsum(sizes[long]) - sizes[long]] = True
    starts = np.flatnonzero(free)
    short = np.flatnonzero(sizes <= LONG_WORD)
    word = np.concatenate((short, np.repeat(long, sizes[long])[starts]))
    begin = np.concatenate((begins[short], at[starts]))
    size = np.concatenate((sizes[short], np.diff(np.append(starts, len(at)))))
    order = np.argsort(begin, kind="stable")
    return begin[order], size[order], word[order]


def encode_words(words: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and how many each word has."""
    text = [w.decode("utf-8", "replace") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, text), np.int64, len(text))
    points = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Pieces show a space as a mark.  Where the text itself has that mark, no
    # piece may match it, so it is written as bytes and comes back unchanged.
    points[points == ord(MARK)] |= _LITERAL
    points[points == 0x20] = ord(MARK)
    begins, sizes, parent = cut_long_words(points, np.cumsum(sizes) - sizes, sizes, pieces)
    order = np.argsort(sizes, kind="stable")
    words_of, ids_of, at = [], [], 0
    while at < len(order):
        size = int(sizes[order[at]])
        same = int(np.searchsorted(sizes[order], size, "right"))
        upto = min(same, at + max(1, _CELLS // (size * min(size, pieces.longest))))
        own = order[at:upto]
        grid = points[begins[own, None] + np.arange(size)]
        row, start, piece = segment(grid, pieces)
        word = own[row]
        lost = np.flatnonzero(piece < 0)
        if len(lost):
            spelled = [chr(c).encode() for c in (grid[row[lost], start[lost]] & ~_LITERAL).tolist()]
            spans = np.ones(len(piece), np.int64)
            spans[lost] = [len(b) for b in spelled]
            piece, word = np.repeat(piece, spans), np.repeat(word, spans)
            piece[piece < 0] = pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        words_of.append(word)
        ids_of.append(piece)
        at = upto
    if not words_of:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    word, ids = np.concatenate(words_of), np.concatenate(ids_of)
    return ids[np.argsort(word, kind="stable")], np.bincount(parent[word], minlength=len(text))


def encode_column(texts: pa.Array, pieces: Pieces) -> pa.Array:
    """The piece ids of each text as a list; an empty text has none."""
    data, offsets = text_bytes(texts)
    # Every text gets a space in front, as the first word of a sentence has.
    filled = np.diff(offsets) > 0
    shifted = np.insert(data, offsets[:-1][filled], 0x20)
    offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
    space = shifted == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begins)
    coded = strings(shifted, np.append(starts, len(shifted))).dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False)
    ids, sizes = encode_words(coded.dictionary, pieces)
    out = ids[ragged((np.cumsum(sizes) - sizes)[which], sizes[which])]
    upto = np.concatenate(([0], np.cumsum(sizes[which])))[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(out, pa.int32()))


def decode_column(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of ids, without the space put in front of it."""
    flat, ends = ids.flatten().to_numpy(zero_copy_only=False), ids.value_lengths().fill_null(0).to_numpy()
    sizes = np.diff(pieces.offsets)[flat]
    data = pieces.flat[ragged(pieces.offsets[flat], sizes)]
    offsets = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(ends)))]
    first = offsets[:-1][np.diff(offsets) > 0]
    led = first[data[first] == 0x20]
    kept = np.ones(len(data), bool)
    kept[led] = False
    moved = np.concatenate(([0], np.cumsum(kept)))[offsets]
    return strings(data[kept], moved).cast(pa.large_string())


def encode_documents(docs: DataFrame, pieces: Pieces, with_text: bool = False) -> DataFrame:
    """doc_id, ids and n_pieces for every row; a null text counts as empty.

    ``with_text`` adds the text that the ids decode to, in the same pass.
    """
    names = ["doc_id", "ids", "n_pieces"] + ["text"] * with_text

    def encode(batches):
        for batch in slices(batches, "text", (1 if with_text else 4) << 20):
            ids = encode_column(batch.column("text"), pieces)
            columns = [batch.column("doc_id"), ids, ids.value_lengths()]
            yield pa.RecordBatch.from_arrays(columns + ([decode_column(ids, pieces).cast(pa.string())] if with_text else []), names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(docs["doc_id"].alias("doc_id"), text_of(docs).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_pieces int" + ", text string" * with_text)


def decode_documents(coded: DataFrame, pieces: Pieces) -> DataFrame:
    """``coded`` with the column text made from its ids; it has no such column yet."""

    def decode(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, decode_column(part.column("ids"), pieces).cast(pa.string())], [*part.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in coded.schema)
    return coded.mapInArrow(decode, f"{fields}, text string")
