"""Plain Python versions of the corpus operators, for small inputs."""

import re
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text, n=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_duplicates(docs):
    sets = {i: shingles(t) for i, t in docs}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 0.8 <= min(len(sets[a]), len(sets[b])) / max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = groups(sets, links)
    return {(i, len(s), found[i]) for i, s in sets.items()}


def linked_vectors(vectors, least=0.95):
    good = {i: np.array(v, dtype=float) for i, v in vectors
            if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = [(a, b) for a, b in combinations(good, 2)
             if good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= least]
    found = groups([i for i, _ in vectors], links)
    return {(i, sum(i in pair for pair in links), found[i], found[i] == i) for i, _ in vectors}


def removed_words(docs, window=20):
    """Words covered by a window that also starts earlier, per document in order of id."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def removed_bytes(docs, window=400):
    """Bytes covered by a string that starts anywhere else too."""
    count, out = {}, {}
    data = {i: (t or "").encode() for i, t in docs}
    for text in data.values():
        for at in range(len(text) - window + 1):
            key = hash(text[at:at + window])
            count[key] = count.get(key, 0) + 1
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - window + 1):
            if count[hash(text[at:at + window])] > 1:
                gone[at:at + window] = True
        spans = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if text else 0
        out[i] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out
