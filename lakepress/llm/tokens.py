"""Token counts by byte-pair merging, without producing the tokens.

A text's count is its number of symbols less the merges that its vocabulary
allows: the best-ranked adjacent pair is merged until none is left. Candidate
pairs wait in a heap, symbols form a linked list, so a word of n characters takes
O(n log n). Merges never cross a word boundary, and words repeat, so each worker
remembers the counts of recent words.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakepress.session import read_table

MARK = "▁"  # stands for a space in the vocabulary
CONTEXT_TOKENS = 4096


class PairMerger(dict):
    """Counts of words by word; a missing one is counted on first use.

    ``scores`` maps each piece of the vocabulary to its score; the pair whose
    union scores highest is merged first, the leftmost among equals. Characters
    outside the vocabulary count as their UTF-8 bytes.
    """

    LIMIT = 400_000  # words remembered, some 50 MB, and as many older ones

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.characters = {p for p in scores if len(p) == 1}
        self.older: dict[str, int] = {}
        # Words can be counted apart if no piece holds a space after another character or a line end.
        self.by_word = not any(MARK in p.lstrip(MARK) or "\n" in p for p in scores)

    def symbols(self, text: str) -> int:
        """Tokens of ``text``, in which spaces are already marked."""
        score, n = self.scores.get, len(text)
        count = n if self.characters.issuperset(text) else sum(
            1 if c in self.characters else len(c.encode()) for c in text)
        heap = [(-s, i, i + 1, p) for i in range(n - 1)
                if (s := score(p := text[i:i + 2])) is not None]
        if not heap:
            return count
        heapify(heap)
        # Linked list of symbols by first character; a merged one is blanked.
        parts, before, after = list(text), list(range(-1, n)), list(range(1, n + 1))
        while heap:
            _, i, j, pair = heappop(heap)
            if after[i] != j or not parts[i] or parts[i] + parts[j] != pair:
                continue  # one of the two has been merged since
            parts[i], parts[j] = pair, ""
            k = after[i] = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if (s := score(p := pair + parts[k])) is not None:
                    heappush(heap, (-s, i, k, p))
            if (h := before[i]) >= 0 and (s := score(p := parts[h] + pair)) is not None:
                heappush(heap, (-s, h, i, p))
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:  # words not met for long are forgotten
            self.older = dict(self)
            self.clear()
        n = self.older.get(word)
        self[word] = n = self.symbols(word) if n is None else n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, 0 for an empty or null one."""
        if not text:
            return 0
        marked = MARK + text.replace(" ", MARK)
        if not self.by_word:
            return self.symbols(marked)
        return sum(map(self.__getitem__, WORDS.findall(marked)))


# A run of marks with the characters after it, a line end, or what follows a line end.
WORDS = re.compile(f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")


def piece_scores(model_file: str) -> dict[str, float]:
    """Mergeable pieces of a SentencePiece byte-pair model and their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: tokens of each whole text, 0 for null and empty ones.

    The model file is read once, where the job starts; tasks get its pieces.
    """
    # Python workers keep a broadcast value, and so the words counted, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(PairMerger(piece_scores(model_file)))

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        merger = shared.value
        return pa.array([merger.count(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn("n_tokens", count(F.col(text)))


def token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = with_token_counts(
        read_table(spark, root, "documents").select("doc_id", "text"), model_file)
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
