"""Token ids of whole texts for tokenizers that drop white space.

Such a tokenizer encodes each stretch between white space on its own, so a
worker encodes a stretch once, remembers its ids and joins them for every text.

Defined cases: a null text counts as empty and has only the closing id; a
special token's string inside a text is that token, as the library's default is;
repeated rows give repeated results; a column with the name of the result is refused.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import once_per_worker, text_of

ID_BYTES = 4
# Bytes of remembered words and ids after which a worker starts afresh, and those that an entry takes besides.
REMEMBERED_BYTES = 128 * 2**20
ENTRY_BYTES = 200

# Punctuation that ends a word. A tokenizer never joins it with a letter or digit before it, so it is encoded apart
# and the word is known with and without it.
CLOSING = ".,;:!?&*#$%"
DIGITS = frozenset("0123456789")
# Characters before this one may be plain letters: all of Latin, none that changes with its neighbours.
AFTER_LATIN = 0x250


def plain_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """What the tokenizer's model reads for each letter that is always normalised alike and never ends a piece.

    Words of such letters can go to the model at once. There are none if such a word may hold an added token.
    """
    def read(text: str) -> str | None:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text) if tokenizer.pre_tokenizer else []
        return pieces[0][0] if len(pieces) == 1 else None

    a = read("a")
    alone = {c: read(chr(c)) for c in range(AFTER_LATIN) if chr(c).isalpha()}
    letters = {c: x for c, x in alone.items() if x and read(f"a{chr(c)}a") == f"{a}{x}{a}"}
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return {} if any(letters.keys() >= set(map(ord, content)) for content in added) else letters


class WordIds(dict):
    """Ids, as bytes, by word; those of a new word are found and remembered."""

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.size = Tokenizer.from_str(spec), 0
        self.model, self.letters = self.tokenizer.model, plain_letters(self.tokenizer)
        self.plain = frozenset(map(chr, self.letters))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(CLOSING)
        if len(stem) < len(text) and stem and (stem[-1] in self.plain or stem[-1] in DIGITS):
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        elif self.plain.issuperset(text):
            ids = array("I", [token.id for token in self.model.tokenize(text.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.size += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def encode(self, text: bytes, last: bytes) -> bytes:
        """The ids of a text in UTF-8, followed by ``last``."""
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        return b"".join(map(self.__getitem__, text.split())) + last


def encode_words(docs: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "ids",
                 end_id: int = 0) -> DataFrame:
    """``docs`` with the binary column ``into``: each text's ids and ``end_id``, as little-endian 32-bit numbers.

    ``tokenizer_path`` is a ``.json`` file whose tokenizer drops white space.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    if not drops_white_space(spec):
        raise ValueError(f"{tokenizer_path} keeps white space or joins words with punctuation")
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    key = f"words-{hashlib.sha256(spec.encode()).hexdigest()}"
    last = end_id.to_bytes(ID_BYTES, "little")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = once_per_worker(key, lambda: WordIds(shared.value))
        for texts in batches:
            yield pa.array([known.encode(text.as_py(), last) for text in texts.cast(pa.binary())], pa.binary())

    return docs.withColumn(into, encode(text_of(text_col)))


def drops_white_space(spec: str) -> bool:
    """Whether words have the same ids whatever white space stands around them, and closing punctuation its own."""
    tokenizer = Tokenizer.from_str(spec)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids(" a \n\t b1.,&&&$% ") == ids("a") + ids("b1") + ids(".,&&&$%")


def cut_pieces(docs: DataFrame, max_tokens: int, ids_col: str = "ids") -> DataFrame:
    """A row per stretch of up to ``max_tokens`` ids: ``piece`` numbers them from 0, ``start`` counts the
    document's ids before it, ``length`` its own, and ``ids_col`` holds them. Other columns stay."""
    clash = {"piece", "start", "length"} & set(docs.columns)
    if clash:
        raise ValueError(f"the documents already have columns {sorted(clash)}")
    total = F.octet_length(ids_col) / ID_BYTES
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(total / max_tokens) - 1, F.lit(0)).cast("int"))
    start = F.col("piece").cast("long") * max_tokens
    ids = F.substring(ids_col, (start * ID_BYTES + 1).cast("int"), F.lit(max_tokens * ID_BYTES))
    return (docs.withColumn("piece", F.explode(numbers)).withColumns({"start": start, ids_col: ids})
            .withColumn("length", (F.octet_length(ids_col) / ID_BYTES).cast("long")))
