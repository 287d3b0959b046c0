"""Small test corpora and pure-Python helpers. All texts, addresses and credentials here are synthetic."""

import random
import re
import string
import tracemalloc
from collections import namedtuple
from collections.abc import Callable, Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "score",
    "spans",
    "leader",
    "kept",
    "doc",
    "words",
    "weight",
    "shard",
    "toxic",
    "passages",
    "lang_pred",
    "node",
    "dimension",
    "list",
    "rank",
    "start",
    "merge",
    "_rank",
    "_tile",
    "a.b",
)

Document = namedtuple(
    "Document", "doc_id text lang source n_chars", defaults=("en", "web", None)
)


def generate_text(seed: int, num_words: int, alphabet: str = "aehinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    Document(1, None),
    Document(2, ""),
    Document(3, " \t\n\x0b\x0c\r "),
    Document(4, "12 + 34 = 46 !?", source="signs"),
    Document(5, generate_text(5, 60)),
    Document(5, generate_text(5, 60)),
    Document(6, generate_text(5, 60).upper(), lang=None, source=None),
    Document(None, generate_text(7, 40)),
    Document(None, None, None, None),
    Document(-(2**63), generate_text(8, 60_000), source="books"),
    Document(2**63 - 1, "x" * 20_000 + " " + "7" * 20_000),
    Document(9, "ÉTÉ été İß 😀 漢字    <|endoftext|>  ▁ \x00 it's\x1c end ", lang="fr"),
    Document(
        10, "😀 mail ann@example.org from 192.0.2.1, Password: hunter22", source=None
    ),
    Document(11, "One", source="😀"),
    Document(12, "one", source="～"),
]


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [Document(doc_id, text) for doc_id, text in enumerate(texts)]
    return SparkSession.active().createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and numpy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
