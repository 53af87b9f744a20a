"""Brute-force reference implementations of the matching operators, over dicts of ID to text."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, product

from tests.llm.support import ascii_lower, split_words


def _flags_to_spans(flags):
    spans, offset = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        spans += [{"start": offset, "end": offset + run_length}] * flag
        offset += run_length
    return spans


def remove_repeated_passages(texts, window):
    """Return the removed spans and remaining words for each document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = [False] * len(words)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                removed[i : i + window] = [True] * window
        seen.update(ngrams)
        result[doc_id] = _flags_to_spans(removed), [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
    return result


def repeated_bytes(texts, length):
    """Return the removed spans and remaining bytes for each document ID."""
    texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for doc_id, text in texts.items()
    }
    counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    result = {}
    for doc_id, text in texts.items():
        removed = bytearray(len(text))
        for i, h in enumerate(window_hashes[doc_id]):
            if counts[h] > 1:
                removed[i : i + length] = b"\1" * length
        result[doc_id] = _flags_to_spans(removed), bytes(
            b for b, is_removed in zip(text, removed) if not is_removed
        )
    return result


def is_similar(left, right, min_percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def find_near_duplicates(texts, min_percent):
    """Return the distinct five-word shingle count and component ID for each document ID."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {hash(tuple(words[i : i + 5])) for i in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b], min_percent)
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in components(shingles, edges).items()
    }


def find_near_duplicate_lines(texts, min_percent):
    """Return the indices of lines that are near-duplicates of an earlier line, for each document ID."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        result[doc_id] = []
        for line_no, line in enumerate(texts[doc_id].split("\n")):
            words = frozenset(split_words(ascii_lower(line)))
            if any(is_similar(words, other, min_percent) for other in seen):
                result[doc_id].append(line_no)
            seen.add(words)
    return result


def leaks(texts, items, settings):
    """Return the matched and changed token counts for each (document, leaked item) pair.

    Texts must contain only lowercase words, capitalised names and numbers written as digits.
    """

    def to_template(words):
        return [
            "<number>" if w.isdigit() else "<name>" if w.istitle() else w for w in words
        ]

    def get_matched_positions(item, words, shift):
        width = min(len(item), settings.window)
        template_matches = set()
        exact_matches = set()
        for i in range(max(-shift, 0), len(item) - width + 1):
            item_window = item[i : i + width]
            doc_window = words[i + shift : i + shift + width]
            if item_window == doc_window:
                exact_matches.update(range(i, i + width))
            if to_template(item_window) == to_template(doc_window):
                template_matches.update(range(i, i + width))
        substitutions = {
            (item[i], words[i + shift])
            for i in template_matches
            if not item[i].islower()
        }
        n_one_to_one = min(
            len({pair[side] for pair in substitutions}) for side in (0, 1)
        )
        is_consistent = n_one_to_one >= settings.min_consistency * len(substitutions)
        n_words = sum(item[i].islower() for i in template_matches)
        return (
            template_matches
            if is_consistent and n_words >= settings.min_words
            else exact_matches
        )

    result = {}
    for doc_id, item_id in product(texts, items):
        words, item, matched, unchanged = (
            texts[doc_id].split(),
            items[item_id].split(),
            set(),
            set(),
        )
        for shift in range(-len(item), len(words)):
            positions = get_matched_positions(item, words, shift)
            matched |= positions
            unchanged |= {i for i in positions if item[i] == words[i + shift]}
        if len(matched) >= max(
            min(len(item), settings.min_tokens), settings.shortest_item
        ):
            result[doc_id, item_id] = len(matched), len(matched - unchanged)
    return result
