"""Plain Python versions of the operators, for results on small tables."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import xxhash

SPACE = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def benchmark_overlap(docs, items, size=10):
    """doc -> (n_words, n_hit, items with a window in it, sorted)"""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = split(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = split(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def near_duplicates(docs, size=3, percent=85):
    """doc -> (shingles, smallest doc reachable)"""
    sets = {}
    for doc, text in docs:
        w = re.findall(SPACE, (text or "").translate(LOWER))
        sets[doc] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    holders = {}
    for d in sorted(sets):
        common = Counter(o for s in sets[d] for o in holders.get(s, ()))
        for o, n in common.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[o]) - n):
                a, b = root(d), root(o)
                parent[max(a, b)] = min(a, b)
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    return {d: (len(sets[d]), root(d)) for d in sets}


def counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words"""
    text = text or ""
    w = re.findall(SPACE, text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def repeated_spans(docs, size=50):
    """doc -> (n_bytes, n_removed, n_spans, sha256 of what is left), for distinct ids"""
    seen, out = {}, {}
    for doc, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            seen[data[i : i + size]] = min(doc, seen.get(data[i : i + size], doc))
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i : i + size]] < doc:
                gone[i : i + size] = b"\1" * size
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def url_verdict(url, rules):
    """host, path, rule, verdict or None"""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0].translate(LOWER)
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def edits(word, letters):
    """All texts one inserted, deleted or replaced letter away"""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if k <= len(b)} - {word}


def spelling_variants(texts, shortest=7, least=2, times=10):
    """word -> (form, root, n, n_near, form_n)"""
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= shortest)
    n = {w: k for w, k in found.items() if k >= least}
    near = {w: edits(w, set("".join(n))) & n.keys() for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def fingerprint(text, size=3):
    w = re.findall(SPACE, (text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + size]), 42) for i in range(max(1, len(w) - size + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked_fingerprints(prints, most=3):
    """doc -> smallest doc reachable over fingerprints that differ in ``most`` bits at most"""
    group = {d: d for d in prints}
    for d in sorted(prints):
        linked = {group[o] for o in prints if o <= d and (prints[o] ^ prints[d]).bit_count() <= most}
        group = {o: min(linked) if g in linked else g for o, g in group.items()}
    return group


def vector_codes(vectors, rounds=6):
    """vec_id -> (code, error), and the codebooks, for distinct ids and vectors of one length"""
    usable = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items()) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    points = np.array(list(usable.values())).reshape(len(usable), 8, -1).transpose(1, 0, 2)
    books = points[:, :16].copy()
    for _ in range(rounds + 1):
        distance = ((points[:, :, None] - books[:, None]) ** 2).sum(3)
        code, last = distance.argmin(2), books.copy()
        for part, entry in {(p, e) for p in range(8) for e in code[p]}:
            own = points[part][code[part] == entry]
            books[part, entry] = own.sum(0) // len(own)
    return {v: (bytes(code[:, i].tolist()).hex(), int(distance.min(2)[:, i].sum())) for i, v in enumerate(usable)}, last
