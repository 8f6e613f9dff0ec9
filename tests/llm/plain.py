"""Brute-force Python reference implementations of the operators' exact computations."""

import base64
import html
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import tiktoken

from tableferry.llm.pre_tokens import PRE_TOKEN_PATTERN

_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def shingles(tokens: list, width: int = 5) -> set[tuple]:
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def extract_article(page: str | None) -> str:
    """Extract the main text from a sample page's single ``<article>`` element."""
    match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = re.split("</?(?:p|h1|br)>", match[1].replace("<b>", "")) if match else []
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary count and add-one smoothed log10 probability."""

    def tokenize(text: str | None) -> list[bytes]:
        return [word.lower() for word in words(text)] + [b""]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    frequencies_per_text = [
        [counts[token] for token in tokenize(text)] for text in texts
    ]
    return [
        (
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((n + 1) / total) for n in frequencies),
        )
        for frequencies in frequencies_per_text
    ]


def build_tokenizer(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def near_duplicate_groups(docs: list[tuple[int, str | None]]) -> list[tuple]:
    """Group documents by exact Jaccard similarity, comparing every pair that shares a shingle."""
    shingle_sets = {
        doc_id: shingles([word.lower() for word in words(text)])
        for doc_id, text in docs
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    overlap_counts = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlap_counts.update(dict.fromkeys(combinations(doc_ids, 2), n_shingles))
    for (a, b), n_shared in overlap_counts.items():
        if groups[a] is not groups[b] and 4 * n_shared >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def containment_scores(
    texts: list[str | None], items: list[tuple[int, str]]
) -> list[dict]:
    """Return ``{item_id: containment}`` for each text, keeping scores of at least 0.5."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(tokenize(text)))
    ]
    widths = {len(min(item_shingles)) for _, item_shingles in shingled_items}
    results = []
    for text in texts:
        text_shingles = set().union(
            *[shingles(tokenize(text), width) for width in widths]
        )
        scores = {
            item_id: len(item_shingles & text_shingles) / len(item_shingles)
            for item_id, item_shingles in shingled_items
        }
        results.append(
            {item_id: score for item_id, score in scores.items() if score >= 0.5}
        )
    return results


def pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            re.compile(_SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
            2,
            6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_rule_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )
