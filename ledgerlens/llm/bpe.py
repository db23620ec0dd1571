"""Byte-pair encoding and decoding of whole texts.

Works from the JSON file of a lower-casing tokenizer with word ends: a text is
normalised, cut into words, and each word is merged on its own. The parts of a
word lie in one contiguous list beside the list of the ranks of adjacent pairs;
the lowest rank is found by scanning, the boundary there is deleted and only
the two neighbouring ranks are looked up again. Words are short, so this beats
a heap or a linked list; only words of many hundred bytes, which are none of a
language, take those. Recent words are remembered, since natural text repeats
them.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words remembered per Python worker.
REMEMBERED_WORDS = 1 << 16
#: Texts coded before their tokens are handed on; Spark passes thousands at once, whose token lists would fill the memory.
STEP_TEXTS = 256
NO_RANK = 1 << 60
#: Bytes of a word from which scans take longer than a heap.
LONG_WORD = 1000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else 256 and up."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEndBpe:
    """A tokenizer read from the text of its JSON file, in which every merge makes a token of its own."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.characters = byte_characters()
        self.encoded_word = functools.lru_cache(REMEMBERED_WORDS)(self._encoded_word)

    def merge(self, word: str) -> list[str]:
        """The final parts of one word."""
        parts = [self.characters[b] for b in word.encode()]
        parts[-1] += self.word_end
        if len(parts) > LONG_WORD:
            return self.merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            while i >= 0:
                parts[i] += parts.pop(i + 1)
                del ranks[i]
                if i:
                    ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_RANK)
                if i < len(ranks):
                    ranks[i] = rank((parts[i], parts[i + 1]), NO_RANK)
                # Further pairs of this rank follow to the right; long words need no scan from the start for each.
                i = ranks.index(lowest, i) if lowest in ranks[i:] else -1
        return parts

    def merge_long(self, parts: list[str]) -> list[str]:
        """Like ``merge``, in time that hardly grows faster than the number of parts."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = self.ranks.get
        # Pairs by rank, then place; one that a merge has changed since is skipped.
        pairs = [(rank(pair, NO_RANK), i, *pair) for i, pair in enumerate(zip(parts, parts[1:]))]
        heapq.heapify(pairs)
        while pairs and (lowest := heapq.heappop(pairs))[0] < NO_RANK:
            _, i, left, right = lowest
            j = after[i]
            if j == len(parts) or (parts[i], parts[j]) != (left, right):
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                heapq.heappush(pairs, (rank((parts[i], parts[after[i]]), NO_RANK), i, parts[i], parts[after[i]]))
            if before[i] >= 0:
                heapq.heappush(pairs, (rank((parts[before[i]], parts[i]), NO_RANK), before[i], parts[before[i]], parts[i]))
        return [part for part in parts if part]

    def _encoded_word(self, word: str) -> tuple[int, ...]:
        return tuple(self.ids[p] for p in self.merge(word) if p in self.ids)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; the strings of special tokens become those tokens."""
        found: list[int] = []
        for i, part in enumerate(self.special_parts(text)):
            if i % 2:
                found.append(self.special[part])
            else:
                # A capital sigma lower-cases alike everywhere, also at the end of a word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in self.words(plain):
                    found += self.encoded_word(word)
        return found

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, word ends and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(2)
def _tokenizer(path: str) -> WordEndBpe:
    with open(path, encoding="utf-8") as file:
        return WordEndBpe(file.read())


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``, the token ids of each whole text, and with ``decode`` also ``decoded``, the text they decode to.

    ``tokenizer_file`` is a path on the driver, from where executors fetch it.
    A null or empty text has no tokens and decodes to the empty string; other
    columns stay, and earlier columns of these two names are replaced.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    @F.pandas_udf("token_ids array<int>, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(SparkFiles.get(name))
        for texts in batches:
            for at in range(0, len(texts), STEP_TEXTS):
                ids = [tokenizer.encode(x or "") for x in texts.iloc[at : at + STEP_TEXTS]]
                yield pd.DataFrame({"token_ids": ids, "decoded": [tokenizer.decode(x) if decode else None for x in ids]})

    both = docs.withColumn("token_ids", coded(F.col(text)))
    if decode:
        both = both.withColumn("decoded", F.col("token_ids.decoded"))
    return both.withColumn("token_ids", F.col("token_ids.token_ids"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and its decoded text."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
