"""Token counts of whole texts, and of every prefix of them.

The table of a text follows a recurrence over the prefixes of each word: a prefix counts one more than the prefix before
its last token, which is the one that the token before it does not merge with. With the ends of the text's own tokens
it tells how many tokens any prefix has and where to cut for a budget, and the text is never encoded again.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.bpe import PATTERN, load_encoding, token_bytes
from tickpanel.llm.storage import documents

#: Tokens that fit a model's window.
LIMIT = 512
#: Words, and pairs of tokens, that a process remembers.
_KEPT = 300_000
_WORD = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
#: The same words by a faster expression, for texts of characters up to U+02AF without superscript digits and fractions, and common punctuation.
_LETTERS, _SPACES = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02af", " \t-\r\x85\xa0"
_LATIN = re.compile("[\x00-\xb1\xb4-\xb8\xba\xbb\xbf-\u02af\u2010-\u2027\u2030-\u205e]*")
_LATIN_WORD = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^{_SPACES}{_LETTERS}0-9]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_TWO_BLANKS = regex.compile(r"\p{White_Space}{2}")
#: One of a word's own tokens ends before a character; lower bits hold the tokens of a prefix.
_OWN = 1 << 28
_BLANKS = frozenset(c for c in map(chr, range(0x3001)) if regex.match(r"\p{White_Space}", c))


class PrefixCounts:
    """The token ends of one text, asked by characters."""

    def __init__(self, text: str, tokenizer: str) -> None:
        self.ends = prefix_counts(text, tokenizer)[1]

    def tokens(self, n_chars: int) -> int:
        """Whole tokens within the first ``n_chars`` characters."""
        return int(np.searchsorted(self.ends, n_chars, "right"))

    def longest(self, n_tokens: int) -> int:
        """Characters of the longest prefix made of at most ``n_tokens`` whole tokens."""
        return int(self.ends[min(n_tokens, len(self.ends)) - 1]) if n_tokens > 0 and len(self.ends) else 0


class _Words(dict):
    """For each word, by characters: the tokens of the prefix that ends there, encoded alone, and in the upper bits how many of the
    word's own tokens end within the character that begins there or right before it (int32)."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.ranks, self.encode, self.pairs, self.old = encoding._mergeable_ranks, encoding._core_bpe.encode_single_piece, {}, {}
        self.longest, self.lengths = max(map(len, self.ranks)), token_bytes(encoding).tolist()

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        if pair not in self.pairs:
            if len(self.pairs) >= _KEPT:
                self.pairs.clear()
            self.pairs[pair] = self.encode(pair[0] + pair[1]) == [self.ranks[x] for x in pair]
        return self.pairs[pair]

    def __missing__(self, word: str) -> bytes:
        table = self.old.get(word) or self._table(word)
        if len(word) <= 64:
            if len(self) >= _KEPT // 2:  # words that were not asked for since the last time are forgotten
                self.old = dict(self)
                self.clear()
            self[word] = table
        return table

    def _table(self, word: str) -> bytes:
        data, ranks, encode = word.encode(), self.ranks, self.encode
        if len(word) <= 24 and word not in ("'re", "'ve", "'ll"):  # faster than the recurrence
            prefixes = [data[:n] for n in range(1, len(data) + 1)] if len(data) == len(word) else [word[:n].encode() for n in range(1, len(word) + 1)]
            counts = [1 if x in ranks else len(encode(x)) for x in prefixes]
        else:
            counts = self._long(word, data)
        if counts[-1] > 1:
            starts = None if len(data) == len(word) else np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1  # character of each byte
            for end in accumulate(self.lengths[t] for t in encode(data)[:-1]):
                counts[end if starts is None else starts[end]] += _OWN
        return array("i", counts).tobytes()

    def _long(self, word: str, data: bytes) -> list[int]:
        counts, last = [0], [b""]
        for end in range(1, len(data) + 1):
            for start in range(max(end - self.longest, 0), end):
                token = data[start:end]
                if token in self.ranks and (not start or self._stay_apart((last[start], token))):
                    break
            counts.append(counts[start] + 1)
            last.append(token)
        if word in ("'re", "'ve", "'ll"):
            counts[2] = 2  # not a word yet: a quote and a letter
        return [n for n, after in zip(counts[1:], [*data[1:], 0], strict=True) if after & 0xC0 != 0x80]


@lru_cache(maxsize=4)
def _words(tokenizer: str) -> _Words:
    return _Words(load_encoding(tokenizer))


def _plain_prefixes(text: str, table: _Words) -> tuple[np.ndarray, np.ndarray, str, int]:
    """Tokens of every prefix of a text without special tokens, the ends of its own tokens, its last word, and the tokens before that."""
    words = (_LATIN_WORD if _LATIN.fullmatch(text) else _WORD).findall(text)
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), "", 0
    counts = np.frombuffer(b"".join([table[w] for w in words]), np.int32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    own = np.append(counts >> 28, 0)
    own[ends] += 1  # the last token of each word
    counts = counts & (_OWN - 1)
    before = np.cumsum(counts[ends - 1]) - counts[ends - 1]
    counts += np.repeat(before, sizes).astype(np.int32)
    if _TWO_BLANKS.search(text):
        for k, (word, after) in enumerate(pairwise(words)):
            if word[-1] in _BLANKS and after[0] in _BLANKS:  # the last blank of a run belongs to it until the next word begins
                counts[ends[k]] = before[k] + np.frombuffer(table[word + after[0]], np.int32)[-1] % _OWN
    return counts, np.repeat(np.arange(len(own)), own), words[-1], int(before[-1])


def prefix_counts(text: str, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """For every prefix of a text, by its characters, the number of tokens that it has when encoded alone; and the characters that are complete
    at the end of each token of the text."""
    table, out, ends, length, total, word, before = _words(tokenizer), [], [], 0, 0, "", 0
    special = "|".join(map(regex.escape, load_encoding(tokenizer)._special_tokens))
    for k, part in enumerate(regex.split(f"({special})", text) if special else [text]):
        if k % 2:  # plain text up to its last character
            own = _plain_prefixes(word + part[:-1], table)[0][len(word):] + before
            out.append(np.append(own, total + 1).astype(np.int32))
            ends.append(np.array([length + len(part)]))
            total += 1
        else:
            own, own_ends, word, at = _plain_prefixes(part, table)
            out.append(own + np.int32(total))
            ends.append(own_ends + length)
            before = total + at
            total += int(own[-1]) if len(own) else 0
        length += len(part)
    return np.concatenate(out), np.concatenate(ends).astype(np.int32)


def prefix_table(text: str | Column, tokenizer: str) -> Column:
    """struct(counts, ends) of a text: the tokens of each of its prefixes, and the characters that are complete at the end of each of its own tokens.

    Null counts as empty: no tokens. ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    @F.arrow_udf("counts array<int>, ends array<int>")
    def table(texts: pa.Array) -> pa.Array:
        counts, ends = [], []
        for text in texts:
            own = prefix_counts(text.as_py() or "", tokenizer)
            counts.append(own[0])
            ends.append(own[1])
        lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *x]), pa.int32())) for x in (counts, ends)]
        return pa.StructArray.from_arrays(lists, names=["counts", "ends"])

    return table(F.col(text) if isinstance(text, str) else text)


def read_counts(table: Column, limit: int = LIMIT) -> Column:
    """struct(n_tokens, cut) from a prefix table: the tokens of the text, and the characters of its longest prefix of at most ``limit`` whole tokens."""
    counts, ends = table["counts"], table["ends"]
    n_tokens = F.coalesce(F.get(counts, F.size(counts) - 1), F.lit(0))
    cut = F.when(n_tokens <= limit, F.size(counts)).otherwise(F.coalesce(F.get(ends, F.lit(limit - 1)), F.lit(0)))
    return F.struct(n_tokens.cast("long").alias("n_tokens"), cut.cast("long").alias("cut"))


def count_tokens(text: str | Column, tokenizer: str, limit: int = LIMIT) -> Column:
    """struct(n_tokens, cut) of the whole text, read from its prefix table."""
    return read_counts(prefix_table(text, tokenizer), limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, whether it exceeds the window, where to cut it to fit, and the tokens of each of its prefixes.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    t = read_counts(F.col("prefixes"))
    return (documents(spark, data_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), prefix_table("text", path).alias("prefixes"))
            .select("doc_id", "n_bytes", t["n_tokens"].alias("n_tokens"), (t["n_tokens"] > LIMIT).alias("over_limit"), t["cut"].alias("cut_chars"), F.col("prefixes.counts").alias("prefix_tokens")))
