"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def utf8(text):
    return (text or "").encode()


def spaced_words(text):
    return utf8(text).lower().split()


def alphanumeric_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(text, size=5):
    words = spaced_words(text)
    return set(windows(words, min(size, len(words)))) if words else set()


def is_jaccard_similar(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def components(num_vertices, edges):
    """Return each vertex's connected component as a set of vertex indices."""
    groups = [{vertex} for vertex in range(num_vertices)]
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for vertex in groups[b]:
                groups[vertex] = groups[a]
    return groups


def assign_components(ids, edges):
    """Return ``(component_id, degree)`` per vertex, using the component's minimum non-null ID."""
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    return [
        (
            min(
                (ids[member] for member in group if ids[member] is not None),
                default=None,
            ),
            degrees[i],
        )
        for i, group in enumerate(components(len(ids), edges))
    ]


def jaccard_groups(rows, percent=75, size=5):
    sets = [shingles(text, size) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [(a, b) for a, b in pairs if is_jaccard_similar(sets[a], sets[b], percent)]
    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (id_, len(doc_shingles), *rest)
        for id_, doc_shingles, rest in zip(ids, sets, assign_components(ids, edges))
    )


def remove_spans(content, spans):
    """Remove `spans` from `content` and return the remaining bytes and the merged spans."""
    mask = bytearray(len(content))
    for start, end in spans:
        mask[start:end] = b"x" * (end - start)
    remaining = bytes(byte for byte, is_removed in zip(content, mask) if not is_removed)
    return remaining, tuple(run.span() for run in re.finditer(b"x+", mask))


def remove_repeated_windows(texts, size):
    """Apply `remove_spans` to each text for byte windows that occur more than once overall."""
    contents = [utf8(text) for text in texts]
    hashes = [
        [hash(doc[i : i + size]) for i in range(len(doc) - size + 1)]
        for doc in contents
    ]
    counts = Counter(key for doc_hashes in hashes for key in doc_hashes)
    return [
        remove_spans(
            content,
            [(i, i + size) for i, key in enumerate(doc_hashes) if counts[key] > 1],
        )
        for content, doc_hashes in zip(contents, hashes)
    ]


def without_repeated_paragraphs(rows, min_words):
    """Apply `remove_spans` to each row for paragraphs and n-grams also found under a lower ID."""
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    paragraphs, ngrams = [], defaultdict(list)
    for row, (_, text) in enumerate(rows):
        words = list(re.finditer(rb"\S+", utf8(text).lower()))
        for ngram in windows(words, min_words):
            ngrams[hash(tuple(word[0] for word in ngram))].append(
                (row, ngram[0].start(), ngram[-1].end())
            )
        for line in re.finditer(rb"\S([^\n]*\S)?", utf8(text)):
            paragraphs.append(((row, *line.span()), shingles(line[0].decode())))
    pairs = combinations(range(len(paragraphs)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_jaccard_similar(paragraphs[a][1], paragraphs[b][1])
    ]
    clusters = [
        [paragraphs[p][0] for p in group]
        for group in components(len(paragraphs), edges)
    ]

    def iter_duplicates(groups):
        for locations in groups:
            min_rank = min(ranks[row] for row, _, _ in locations)
            yield from (loc for loc in locations if ranks[loc[0]] > min_rank)

    spans = defaultdict(list)
    duplicates = set(iter_duplicates(clusters))
    for row, start, end in iter_duplicates(ngrams.values()):
        spans[row].append((start, end))
    lines = [loc for loc, _ in paragraphs]
    for (row, is_duplicate), locations in groupby(
        lines, lambda loc: (loc[0], loc in duplicates)
    ):
        consecutive_spans = [(start, end) for _, start, end in locations]
        words = utf8(rows[row][1])[
            consecutive_spans[0][0] : consecutive_spans[-1][1]
        ].split()
        if is_duplicate and len(words) >= min_words:
            spans[row] += consecutive_spans
    return [remove_spans(utf8(text), spans[row]) for row, (_, text) in enumerate(rows)]


def contamination(text, items, size=10):
    """Return the word count, the matched word count and the IDs of matched benchmark items."""
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := alphanumeric_words(item_text):
            ngram_size = min(size, len(item_words))
            item_ngrams = set(windows(item_words, ngram_size))
            for start, ngram in enumerate(windows(words, ngram_size)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )
