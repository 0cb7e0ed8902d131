"""Brute-force reference implementations of the corpus operators, over lists of (id, text)."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def reference_near_duplicates(rows):
    ngrams = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        ngrams[doc_id] = set(word_ngrams(words, min(5, len(words)))) if words else set()
    labels = {doc_id: doc_id for doc_id in ngrams}
    for a, b in combinations(ngrams, 2):
        if ngrams[a] and 100 * len(ngrams[a] & ngrams[b]) >= 75 * len(
            ngrams[a] | ngrams[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(i, len(ngrams[i]), labels[i], labels[i] == i) for i in ngrams]


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def reference_contamination(rows, benchmark_items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in word_ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        covered = set()
        item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    covered.update(range(start, start + n))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        contaminated = bool(covered) and 20 * len(covered) >= len(words)
        results.append(
            (doc_id, len(words), len(covered), sorted(map(str, item_ids)), contaminated)
        )
    return results


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_repeated_lines(rows, max_edits, min_length):
    def is_near_duplicate(line, other):
        if (
            min(len(line), len(other)) < min_length
            or abs(len(line) - len(other)) > max_edits
        ):
            return False
        return edit_distance(line, other) <= max_edits

    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        kept_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            if not split_words(line):
                kept_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        results.append((doc_id, len(lines), n_exact, n_near, "\n".join(kept_lines)))
    return results


def reference_repeated_passages(rows, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = word_ngrams(words, window_size)
        covered = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window_size)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in covered
        )
        results.append((doc_id, len(words), len(covered), deduped_text))
    return results


def tokens_of(text):
    return [*split_words(ascii_lower(text)), None]


def reference_unigram_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    results = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens_of(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        results.append(
            (doc_id, len(token_counts), sum(count > 0 for count in token_counts), score)
        )
    return results
