"""Plain-Python graph algorithms used to check the Spark versions."""

from __future__ import annotations

from collections import Counter, defaultdict, deque


def nodes_of(edges):
    return {x for e in edges for x in e}


def undirected(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def triangles(edges):
    adj = undirected(edges)
    n = 0
    for a in adj:
        for b in adj[a]:
            if b > a:
                n += sum(1 for c in adj[a] & adj[b] if c > b)
    return n


def components(edges):
    parent = {x: x for x in nodes_of(edges)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


def strong_components(edges):
    nodes = sorted(nodes_of(edges))
    fwd, bwd = defaultdict(set), defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
        bwd[b].add(a)
    order, seen = [], set()
    for s in nodes:
        if s in seen:
            continue
        seen.add(s)
        stack = [(s, iter(sorted(fwd[s])))]
        while stack:
            v, it = stack[-1]
            for w in it:
                if w not in seen:
                    seen.add(w)
                    stack.append((w, iter(sorted(fwd[w]))))
                    break
            else:
                stack.pop()
                order.append(v)
    comp = {}
    for s in reversed(order):
        if s in comp:
            continue
        members, queue = [s], [s]
        comp[s] = s
        while queue:
            v = queue.pop()
            for w in bwd[v]:
                if w not in comp:
                    comp[w] = s
                    members.append(w)
                    queue.append(w)
        low = min(members)
        for m in members:
            comp[m] = low
    return comp


def hops(edges, source):
    fwd = defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
    dist = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        for w in fwd[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def pagerank(edges, d=0.85, rounds=300):
    nodes = sorted(nodes_of(edges))
    simple = {(a, b) for a, b in edges if a != b}
    out = Counter(a for a, _ in simple)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(r for v, r in rank.items() if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, b in simple:
            new[b] += d * rank[a] / out[a]
        rank = new
    return rank


def core_numbers(edges):
    adj = undirected(edges)
    deg = {v: len(adj[v]) for v in nodes_of(edges)}
    core = {}
    remaining = dict(deg)
    k = 0
    while remaining:
        v = min(remaining, key=lambda x: remaining[x])
        k = max(k, remaining[v])
        core[v] = k
        del remaining[v]
        for w in adj.get(v, ()):
            if w in remaining:
                remaining[w] -= 1
    return core


def recommendations(edges, k=5):
    simple = {(a, b) for a, b in edges if a != b}
    fwd = defaultdict(set)
    for a, b in simple:
        fwd[a].add(b)
    out = {}
    for u in list(fwd):
        cnt = Counter()
        for v in fwd[u]:
            for w in fwd.get(v, ()):
                if w != u and w not in fwd[u]:
                    cnt[w] += 1
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
        for i, (w, c) in enumerate(ranked, 1):
            out[(u, i)] = (w, c)
    return out
