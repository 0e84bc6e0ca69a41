"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer


def tokenize_into_chunks(rows, tokenizer_path, capacity):
    """Tokenize each full text and yield (doc_id, chunk index, start, length, token IDs) tuples."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def best_fit_remaining_capacity(lengths, capacity):
    """Return the sorted remaining capacities of sequences packed by best-fit decreasing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in remaining if space >= length]
        if candidates:
            remaining.remove(min(candidates))
        remaining.append(min(candidates, default=capacity) - length)
    return sorted(remaining)


def validate_placements(placements, capacity):
    """Assert that (sequence, offset, length) placements have no gaps or overlaps.

    Return the sorted remaining capacities of the sequences.
    """
    used_by_sequence = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used_by_sequence[sequence]
        used_by_sequence[sequence] += length
    return sorted(capacity - used for used in used_by_sequence.values())


def remove_repeated_spans(rows, window_size):
    """Yield (doc_id, removed spans, remaining bytes) by counting every byte window of each text."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window_size))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        remaining = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, [{"start": start, "end": end} for start, end in spans], remaining


def repeated_words(rows, ngram_size):
    """For each text, yield the indices of the words covered by a repeated word n-gram."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        text[i : i + ngram_size]
        for text in texts
        for i in range(len(text) - ngram_size + 1)
    )
    for text in texts:
        starts = (
            i
            for i in range(len(text) - ngram_size + 1)
            if counts[text[i : i + ngram_size]] > 1
        )
        yield {word_index for i in starts for word_index in range(i, i + ngram_size)}


def remove_repeated_passages(rows, window_size, ngram_size):
    """Yield (doc_id, text) with repeated byte spans and repeated word n-grams removed."""
    results = zip(
        rows, remove_repeated_spans(rows, window_size), repeated_words(rows, ngram_size)
    )
    for (doc_id, text), (_, spans, _), word_indices in results:
        content = (text or "").encode()
        word_matches = list(re.finditer(rb"\S+", content))
        removed_offsets = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        for n in word_indices:
            removed_offsets.update(
                range(
                    word_matches[n].start(),
                    word_matches[n + (n + 1 in word_indices)].end(),
                )
            )
        remaining = bytes(
            b for i, b in enumerate(content) if i not in removed_offsets
        ).decode(errors="ignore")
        if not removed_offsets or remaining.strip():
            yield doc_id, remaining if removed_offsets else text


def signed(value):
    """Reinterpret an unsigned 64-bit integer as a signed Spark long."""
    return value - (value >> 63 << 64)


def distance(a, b):
    """Return the Hamming distance between two fingerprints."""
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text):
    """Compute the 64-bit SimHash of a text, one bit at a time."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def partition(nodes, edges):
    """Return the connected components of a graph as sets of nodes."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return set(components.values())


def near_duplicate_groups(rows):
    """Compare all pairs and yield each group as (doc_id, fingerprint, minimum doc_id) rows."""
    fingerprints = [fingerprint(text) for _, text in rows]
    indices = range(len(rows))
    pairs = itertools.combinations(indices, 2)
    similar_pairs = (
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 4
    )
    for group in partition(indices, similar_pairs):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield [(rows[i][0], fingerprints[i], min_doc_id) for i in group]
