"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word, and dynamic programming carries
the best score and its number of pieces. Only pieces made of nothing but spaces reach over several
spaces, and no piece reaches from a word into the next space. So each word is counted together with
the spaces before it, and each distinct pair once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, schema_with, table
from subscriber_mart.llm.words import blocks

SPACE = "▁"
#: What an unknown character costs more than the worst piece.
UNKNOWN = 10
#: A run of spaces with the word after it.
SPACED_WORD = re.compile(f"{SPACE}++[^{SPACE}]*+")
#: Words whose counts a task remembers.
REMEMBERED = 500_000


def load_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a sentencepiece vocabulary with their scores, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}


def spaced_words(text: str) -> list[str]:
    """The words of ``text``, each with the spaces before it; one more space opens the text."""
    return SPACED_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


class Counter(dict):
    """Number of tokens of each word with its spaces, worked out when first asked for.

    Of equally good paths the one with the longer last piece wins, place by place. A character
    that no piece covers counts one token for each of its bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces, self.unknown = pieces, min(pieces.values()) - UNKNOWN
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, text: str) -> int:
        best, count = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        done = 0
        def close(to: int) -> None:
            for i in range(done, to):
                if text[i] not in self.pieces and best[i] + self.unknown > best[i + 1]:
                    best[i + 1], count[i + 1] = best[i] + self.unknown, count[i] + len(text[i].encode())
        for last, (size, score) in self.automaton.iter(text):
            if last > done:
                close(last)
                done = last
            start = last + 1 - size
            if best[start] + score > best[last + 1]:
                best[last + 1], count[last + 1] = best[start] + score, count[start] + 1
        close(len(text))
        if len(self) >= REMEMBERED:
            self.clear()
        self[text] = count[-1]
        return count[-1]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Adds ``n_tokens`` to every row of ``docs``, over its whole text; NULL and empty texts have none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter(pieces)
        for batch in blocks(batches):
            counts = [sum(map(words.__getitem__, spaced_words(t or ""))) for t in batch.column("text").to_pylist()]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    kept = docs.drop("n_tokens")
    return map_texts(kept, counted, schema_with(kept, "n_tokens long"))


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Tokens of all documents; the vocabulary defaults to the piece file in TOKENIZER_DIR."""
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(table(spark, root, "documents").select("doc_id", "text"), pieces).select("doc_id", "n_tokens")
