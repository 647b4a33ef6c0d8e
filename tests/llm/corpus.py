"""Synthetic texts and tables for testing the training-data operators."""

import hashlib
import os
import random
import re
from functools import cache
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from studymirror.llm.tokenizer import resolve_tokenizer_path

SYLLABLES = {
    "aa": "ka ko ki ta to na ni mu ra shi".split(),
    "bb": "sch ber ung ein ver lich ge tz ü pf".split(),
    "cc": "eau oi é qu ment le ç aux vi en".split(),
    "dd": "ка ло ми ну ст пр ой ве да жи".split(),
    "ee": "th ing wh ed ly ough ck ee sp ay".split(),
    "ff": "ci ón ñ ll ue ado ez ja rr os".split(),
    "gg": "αλ φο κη τω μι να ρε συ δο ψι".split(),
}
# Fragments that commonly expose bugs in tokenizers and word splitters.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "the",
        "Àb",
        "s",
        "'",
        "'re",
        "'ll",
        "'v",
        ".",
        ",",
        "!?",
        "12",
        "-" * 9,
        "#$",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\v",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
    ),
    *("é", "e\u0301", "ß", "Σ", "İ", "”", "日本", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "?!",
    "one two",
    "one two",
    "".join(EDGE_CASE_FRAGMENTS),
    "z" * 3000,
]
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


class TextGenerator(random.Random):
    """Generate text in synthetic languages whose word frequencies follow Zipf's law."""

    def words(self, count, lang="aa"):
        vocabulary = _build_vocabulary(lang)
        return [
            vocabulary[int(len(vocabulary) ** self.random()) - 1] for _ in range(count)
        ]

    def text(self, count, lang="aa"):
        return " ".join(self.words(count, lang))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for _ in range(n_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.words(
                self.randint(len(words) == 1, 2), "ee"
            )
        return " ".join(words)

    def awkward(self, count):
        return "".join(self.choices(EDGE_CASE_FRAGMENTS, k=count))


@cache
def _build_vocabulary(lang):
    rng = random.Random(lang)
    syllable_lists = (
        rng.choices(SYLLABLES[lang], k=1 + n.bit_length() // 3) for n in range(5000)
    )
    return list(dict.fromkeys(map("".join, syllable_lists)))


def documents(spark, rows, **constant_columns):
    """Build a three-partition DataFrame from (id, text) pairs, or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    columns |= {
        name: pa.repeat(value, len(pairs)) for name, value in constant_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate and null ids."""
    generator = TextGenerator(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(400_000),
        *(generator.awkward(12) for _ in range(60)),
    ]
    duplicate = (500, generator.text(30))
    return [
        *enumerate(texts),
        duplicate,
        duplicate,
        (500, "other"),
        (None, "no id"),
        (None, None),
    ]


def write_corpus(output_dir, rows, labels=(), pages=()):
    """Write documents (id, text, lang), labels (id, toxic) and pages (id, url, html) as Parquet."""
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(*row, "web", len(row[1] or "")) for row in rows],
        ),
        "labels": (pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}), labels),
        "pages": (
            pa.schema({"page_id": pa.int64(), "url": "string", "html": "string"}),
            pages,
        ),
    }
    for name, (schema, table_rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def get_sample_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(name="documents", scale="sf0.01"):
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def read_sample_rows(scale="sf0.01"):
    return [(row["doc_id"], row["text"]) for row in read_sample_table(scale=scale)]


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_library(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def similar_pairs(sets, min_percent):
    """Yield index pairs of non-empty sets that meet the Jaccard threshold, by brute force."""
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and b and 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= min_percent * (len(a) + len(b) - overlap):
                yield i, j


def unordered(rows):
    """Return rows as sorted tuples for order-independent, null-safe comparison."""
    return sorted(map(tuple, rows), key=repr)
