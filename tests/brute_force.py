"""Plain-Python ranking used as an independent check of the Spark runs.

Written straight from the rules (line parsing, compat arithmetic with
truncated counters, standard damped random surfer) with dictionaries and
loops; only meant for small inputs.
"""

from __future__ import annotations

import math

INT_MAX = 2**31 - 1


def parse_line(line: str) -> tuple[str, list[str], bool]:
    if line.endswith("\r"):
        line = line[:-1]
    if "\t" in line:
        node, rest = line.split("\t", 1)
    else:
        node, rest = line, ""
    trimmed = rest.rstrip(" ")
    neighbors = [] if trimmed == "" else trimmed.split(" ")
    return node, neighbors, rest == ""


def compat_rank(lines: list[str], damping=0.85, tolerance=0.01, max_iter=10):
    """Returns ``(ranks, trace)``; trace rows are (iteration, dangling_mass,
    delta, total_mass)."""
    return compat_rank_parsed([parse_line(x) for x in lines], damping, tolerance, max_iter)


def compat_rank_parsed(parsed, damping=0.85, tolerance=0.01, max_iter=10):
    """Compat ranks of parsed lines ``(id, neighbours, is_dangling)``."""
    n = len(parsed)
    if n == 0:
        return {}, []
    scale = 100 * 10 ** len(str(n))

    def q(x):
        return min(math.floor(x * scale), INT_MAX)

    d = damping
    r0 = 1.0 / n
    last = {}
    for node, nbrs, dangling in parsed:
        last[node] = (nbrs, dangling)
    nodes = set(last)
    for _, nbrs, _ in parsed:
        nodes.update(nbrs)
    prev = {v: (r0 if v in last else 0.0) for v in nodes}
    # iteration 1: every line sends, dangling lines form D
    dmass = sum(q(r0) for _, _, dangling in parsed if dangling) / scale
    inflow = {v: 0.0 for v in nodes}
    for _, nbrs, _ in parsed:
        for t in nbrs:
            inflow[t] += r0 / len(nbrs)
    trace = []
    it = 0
    while True:
        it += 1
        if it > 1:
            dmass = sum(q(prev[v]) for v in nodes if v not in last or last[v][1]) / scale
            inflow = {v: 0.0 for v in nodes}
            for v, (nbrs, _) in last.items():
                for t in nbrs:
                    inflow[t] += prev[v] / len(nbrs)
        new = {
            v: (1 - d) / n + d * ((dmass / n + (1 - d) / n) + d * inflow[v]) for v in nodes
        }
        delta = sum(q(abs(new[v] - prev[v])) for v in nodes) / (float(n) * float(scale))
        total = sum(q(new[v]) for v in nodes) / scale
        trace.append((it, dmass, delta, total))
        prev = new
        if delta < tolerance or it >= max_iter:
            return prev, trace


def standard_rank(links: list[tuple[str, str]], nodes: set[str], damping=0.85, tolerance=0.01, max_iter=10):
    """Standard ranks of a link multiset; returns ``(ranks, trace)``."""
    allnodes = set(nodes)
    for s, t in links:
        allnodes.add(s)
        allnodes.add(t)
    n = len(allnodes)
    out = {v: 0 for v in allnodes}
    for s, _ in links:
        out[s] += 1
    r = {v: 1.0 / n for v in allnodes}
    d = damping
    trace = []
    it = 0
    while True:
        it += 1
        dmass = sum(r[v] for v in allnodes if out[v] == 0)
        c = {v: 0.0 for v in allnodes}
        for s, t in links:
            c[t] += r[s] / out[s]
        new = {v: (1 - d) / n + d * (dmass / n + c[v]) for v in allnodes}
        delta = sum(abs(new[v] - r[v]) for v in allnodes)
        trace.append((it, dmass, delta, sum(new.values())))
        r = new
        if delta < tolerance or it >= max_iter:
            return r, trace


def cleaned_export(lines: list[str]) -> tuple[list[tuple[str, str]], set[str]]:
    """Standard-mode graph of an export: empty ids and neighbours dropped,
    an id's lines pooled."""
    links, nodes = [], set()
    for line in lines:
        node, nbrs, _ = parse_line(line)
        if node == "":
            continue
        nodes.add(node)
        links.extend((node, t) for t in nbrs if t != "")
    return links, nodes
