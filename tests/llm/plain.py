"""Naive reference implementations of the operators, using independent algorithms."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import xxhash

from geoevents.llm.ngram_counts import estimate_discounts
from tests.llm.corpora import split_ascii_words

START, END = "<start mark>", "<end mark>"
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class ReferenceKneserNeyModel:
    """Textbook interpolated modified Kneser-Ney model, backed by dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts([count_of_counts[count] for count in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + split_ascii_words(text) + [END]
        return list(zip(*[tokens[shift:] for shift in range(self.order)]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(followers.values())

    def scores(self, text):
        ngrams = Counter(self.ngrams(text))
        counts = [self.words[ngram[-1]] for ngram in ngrams.elements()]
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        base_score = math.fsum(math.log10((count + 0.1) / total) for count in counts)
        score = math.fsum(
            count * math.log10(self.probability(ngram))
            for ngram, count in ngrams.items()
        )
        return len(counts), sum(map(bool, counts)), base_score, score


def reference_known_spans(text):
    spans = [
        *[
            ("assign", *m.span())
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        *[
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ],
        *[
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ],
    ]
    return sorted(spans, key=lambda span: span[1])


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_ascii_words(text)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and distance(a, b) <= max_distance
    ]
