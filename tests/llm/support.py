"""Synthetic text generators and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from farelake.llm.tokenizing import get_tokenizer_path

SYLLABLES = "an ber co dis el for gan hil in jor ka len mon nor os pra qui ren sta tor ul ven wex yar zo".split()
STOP_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " leading and trailing ",
    "Two  spaces,\ttabs\r\nand\n\n lines   end  ",
    "İstanbul ΟΔΟΣ straße é ́x  no break  wide 　\u0085 \x1c\x1f a",
    "日本語のテキストには空白がありません。 😀👩‍👩‍👧 \U0001d4b3",
    "it's we've I'LL 12345 3.14 <|endoftext|> #*$%&|<> \x00 nul",
    "a a a a a a a a a a a a",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate multi-line text from synthetic words. Different seeds have negligible phrase overlap."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, words + 1):
        if rng.random() < 0.3:
            word = rng.choice(STOP_WORDS)
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        parts += [
            word,
            ".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " ",
        ]
    return "".join(parts[:-1]) + "."


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with unique placeholders."""
    rng = random.Random(seed)
    words = split_words(text)
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"changed{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_near_dedup_rows(
    texts: list[str | None], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return (ID, shingle count, component, kept flag) for each text, using all-pairs Jaccard similarity."""
    shingle_sets = [build_shingles(text, width) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
