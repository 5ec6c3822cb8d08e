"""Brute-force reference implementations of the exact operators. Documents are (id, text) pairs."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

Documents = list[tuple[int | None, str | None]]

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def sliding_windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, ends))


def without_repeated_bytes(documents: Documents, size: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        window
        for doc_id, text in texts
        if doc_id is not None
        for window in sliding_windows(text, size)
    )
    rows = []
    for doc_id, text in texts:
        starts = {
            pos
            for pos, window in enumerate(sliding_windows(text, size))
            if counts[window] > 1 and doc_id is not None
        }
        removed = {
            pos
            for start, end in positions_to_spans(starts)
            for pos in range(start, end - 1 + size)
        }
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )
        rows.append((doc_id, len(text), positions_to_spans(removed), deduped_bytes))
    return rows


def without_repeated_words(documents: Documents, size: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, tuple(re.findall(r"[^ \t-\r]+", text or "")))
        for doc_id, text in documents
    ]
    occurrences = defaultdict(list)
    for doc_id, words in tokenized_docs:
        for pos, ngram in enumerate(
            sliding_windows(words, size) if doc_id is not None else []
        ):
            occurrences[ngram].append((doc_id, pos))
    first_seen = {ngram: min(locations) for ngram, locations in occurrences.items()}
    rows = []
    for doc_id, words in tokenized_docs:
        ngrams = enumerate(sliding_windows(words, size) if doc_id is not None else [])
        removed = {
            pos + offset
            for pos, ngram in ngrams
            if first_seen[ngram] < (doc_id, pos)
            for offset in range(size)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        rows.append((doc_id, len(words), positions_to_spans(removed), deduped_text))
    return rows


def overlaps(documents: Documents, items: Documents, size: int) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                positions_to_spans(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if pii_type == "card":
            luhn_terms = [
                digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
            ]
            return (
                16 <= len(digits) <= 19
                and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
            )
        return pii_type == "email" or 8 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = tuple((text or "").encode().lower().split())
    return Counter(sliding_windows(words, min(size, len(words))))


def probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weights.items()
        )
        for (x_i, y_i), count_i in weights.items()
        if x_i and y_i
    )


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the minimum node id in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def cluster_duplicates(documents: Documents, threshold: float = 0.8) -> list[tuple]:
    doc_shingles = [
        (doc_id, count_shingles(text))
        for doc_id, text in documents
        if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for row_index, (_, shingles) in enumerate(doc_shingles):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    edges = []
    for i, j in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        (left_id, x), (right_id, y) = doc_shingles[i], doc_shingles[j]
        shared_weight = sum(x[shingle] for shingle in x.keys() & y.keys())
        if (
            shared_weight >= threshold * x.total() - 1e-9
            and probability_jaccard(x, y) >= threshold - 1e-9
        ):
            edges.append((left_id, right_id))
    cluster_ids = components([doc_id for doc_id, _ in doc_shingles], edges)
    return [(doc_id, cluster_ids.get(doc_id)) for doc_id, _ in documents]
