"""Brute-force reference implementations of the graph metrics, in pure Python, for small graphs."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise


def valid_edges(rows):
    """Return ``src, dst, weight`` for rows with non-null endpoints and a positive weight (1 if missing or null)."""
    weighted = [
        (row[0], row[1], 1 if len(row) == 2 or row[2] is None else row[2])
        for row in rows
    ]
    return [
        (src, dst, weight)
        for src, dst, weight in weighted
        if None not in (src, dst) and weight > 0
    ]


def build_adjacency(rows, directed=False):
    adjacency = {vertex: set() for edge in valid_edges(rows) for vertex in edge[:2]}
    for src, dst, _ in valid_edges(rows):
        if src != dst:
            adjacency[src].add(dst)
            if not directed:
                adjacency[dst].add(src)
    return adjacency


def count_triangles(adjacency):
    return {
        vertex: sum(b in adjacency[a] for a, b in combinations(neighbors, 2))
        for vertex, neighbors in adjacency.items()
    }


def distances(adjacency, root):
    dist, queue = {root: 0}, [root]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in dist:
                dist[neighbor] = dist[vertex] + 1
                queue.append(neighbor)
    return dist


def components(adjacency):
    """Label each vertex with the smallest id in its connected component."""
    labels = {}
    for vertex in sorted(adjacency):
        if vertex not in labels:
            labels.update(dict.fromkeys(distances(adjacency, vertex), vertex))
    return labels


def shortest_paths(adjacency, root):
    """Return all shortest paths from the root as vertex tuples, grouped by destination."""
    dist = distances(adjacency, root)
    paths = defaultdict(list, {root: [(root,)]})
    for vertex in dist:
        for neighbor in adjacency[vertex]:
            if dist[neighbor] == dist[vertex] + 1:
                paths[neighbor] += [(*path, neighbor) for path in paths[vertex]]
    return paths


def path_loads(adjacency, roots, max_hops=None):
    """Return the loads on intermediate vertices and on arcs when each root sends one unit of flow to each vertex."""
    vertex_loads, arc_loads = Counter(), Counter()
    for root in roots:
        for paths in shortest_paths(adjacency, root).values():
            for path in paths:
                if max_hops is None or len(path) <= max_hops + 1:
                    vertex_loads.update(dict.fromkeys(path[1:-1], 1 / len(paths)))
                    arc_loads.update(dict.fromkeys(pairwise(path), 1 / len(paths)))
    return vertex_loads, arc_loads


def edge_betweenness(adjacency, roots):
    """Return each used edge's load summed over both directions, keyed by both orientations."""
    _, arc_loads = path_loads(adjacency, roots)
    return arc_loads + Counter(
        {(dst, src): load for (src, dst), load in arc_loads.items()}
    )


def girvan_newman(adjacency, n_cuts):
    adjacency = {vertex: set(neighbors) for vertex, neighbors in adjacency.items()}
    for _ in range(n_cuts):
        loads = edge_betweenness(adjacency, adjacency)
        labels = components(adjacency)
        max_loads = defaultdict(float)
        for (src, _), load in loads.items():
            max_loads[labels[src]] = max(max_loads[labels[src]], load)
        for (src, dst), load in loads.items():
            if load >= max_loads[labels[src]] * (1 - 1e-9):
                adjacency[src].remove(dst)
    return components(adjacency)


def assign_communities(rows, memberships):
    """Map each vertex to its smallest community in ``memberships``, defaulting to its own id."""
    candidates = defaultdict(list)
    for vertex, community in memberships:
        if community is not None:
            candidates[vertex].append(community)
    return {
        vertex: min(candidates[vertex], default=vertex)
        for vertex in build_adjacency(rows)
    }


def build_weighted_adjacency(rows):
    """Return a symmetric map of the total weight between adjacent vertices. Self-loops count twice."""
    weights = defaultdict(Counter)
    for src, dst, weight in valid_edges(rows):
        weights[src][dst] += weight
        weights[dst][src] += weight
    return dict(weights)


def _sum_by_label(labels, values):
    totals = Counter()
    for vertex, value in values.items():
        totals[labels[vertex]] += value
    return totals


def modularity(rows, labels):
    weights = build_weighted_adjacency(rows)
    totals = _sum_by_label(
        labels, {vertex: neighbors.total() for vertex, neighbors in weights.items()}
    )
    intra_weight = sum(
        _sum_by_label(labels, neighbors)[labels[vertex]]
        for vertex, neighbors in weights.items()
    )
    return Fraction(intra_weight, totals.total()) - sum(
        Fraction(total, totals.total()) ** 2 for total in totals.values()
    )


@dataclass
class Level:
    """The graph at one Louvain level, with its community labels and the number of completed passes."""

    weights: dict
    internal: Counter
    labels: dict
    clamped: bool
    passes: int = 0

    def __post_init__(self):
        self.k = {
            vertex: neighbors.total() + self.internal[vertex]
            for vertex, neighbors in self.weights.items()
        }
        self.total = sum(self.k.values())

    def sigma_tot(self):
        return _sum_by_label(self.labels, self.k)

    def gains(self):
        sigma_tot = self.sigma_tot()
        gains = {vertex: {} for vertex in self.weights}
        for vertex, neighbors in self.weights.items():
            for community, k_in in _sum_by_label(self.labels, neighbors).items():
                community_degree = sigma_tot[community]
                if community == self.labels[vertex]:
                    community_degree -= self.k[vertex]
                    k_in += (
                        self.internal[vertex] if self.clamped else -neighbors[vertex]
                    )
                gains[vertex][community] = k_in - Fraction(
                    self.k[vertex] * community_degree, self.total
                )
        return gains

    def swept(self, select_label):
        """Return the labels after one sweep. ``select_label`` is ``min`` to move only to lower labels, ``max`` to higher."""
        labels = dict(self.labels)
        for vertex, gains in self.gains().items():
            gain, best_community = max(
                ((gain, community) for community, gain in gains.items()),
                default=(0, None),
            )
            if gain > 0:
                labels[vertex] = select_label(best_community, labels[vertex])
        return labels

    def run(self, min_progress=1, progress_counter=1):
        prev_moves, stalls = 0, 0
        while True:
            moves = 0
            for select_label in (min, max):
                prev_labels, self.labels = self.labels, self.swept(select_label)
                moves += sum(
                    prev_labels[vertex] != label
                    for vertex, label in self.labels.items()
                )
            self.passes += 1
            stalls += moves >= prev_moves - min_progress
            if moves == 0 or stalls > progress_counter:
                return self
            prev_moves = moves

    def quality(self):
        sigma_tot, terms = self.sigma_tot(), []
        for vertex, neighbors in self.weights.items():
            community = self.labels[vertex]
            intra_weight = (
                self.internal[vertex] + _sum_by_label(self.labels, neighbors)[community]
            )
            term = Fraction(intra_weight, self.total) - Fraction(
                self.k[vertex] * sigma_tot[community], self.total**2
            )
            terms.append(term if not self.clamped else max(term, 0) if neighbors else 0)
        return sum(terms)

    def contracted(self):
        weights = {community: Counter() for community in self.labels.values()}
        for vertex, neighbors in self.weights.items():
            weights[self.labels[vertex]].update(_sum_by_label(self.labels, neighbors))
        internal = _sum_by_label(self.labels, self.internal)
        for community, neighbors in weights.items():
            internal[community] += neighbors.pop(community, 0)
        return Level(
            weights,
            internal,
            {community: community for community in weights},
            self.clamped,
        )


def first_level(rows, mode, memberships=()):
    return Level(
        build_weighted_adjacency(rows),
        Counter(),
        assign_communities(rows, memberships),
        clamped=mode == "clamped",
    )


def louvain_levels(rows, mode):
    levels = [first_level(rows, mode).run()]
    prev_quality = -1
    while levels[-1].quality() > prev_quality + 0.001 and (
        mode == "standard" or levels[-1].passes > 2
    ):
        prev_quality = levels[-1].quality()
        next_level = levels[-1].contracted()
        if not any(next_level.weights.values()):
            break
        levels.append(next_level.run())
    return levels


def labels_by_level(levels):
    """Return the community of every original vertex after each level."""
    composed = [levels[0].labels]
    for level in levels[1:]:
        composed.append(
            {
                vertex: level.labels[community]
                for vertex, community in composed[-1].items()
            }
        )
    return composed


def louvain(rows, mode):
    levels = louvain_levels(rows, mode)
    qualities = [level.quality() for level in levels]
    return labels_by_level(levels)[
        qualities.index(max(qualities)) if mode == "standard" else -1
    ]


def sequential_louvain_modularity(rows):
    """Return the modularity achieved by sequential Louvain, which moves one vertex at a time."""
    level = first_level(rows, "standard")
    while True:
        labels, sigma_tot, converged = level.labels, level.sigma_tot(), False
        while not converged:
            converged = True
            for vertex, neighbors in level.weights.items():
                prev_label, k = labels[vertex], level.k[vertex]
                k_in = _sum_by_label(
                    labels,
                    {
                        other: weight
                        for other, weight in neighbors.items()
                        if other != vertex
                    },
                )
                sigma_tot[prev_label] -= k
                gains = {
                    label: k_in[label] * level.total - k * sigma_tot[label]
                    for label in [prev_label, *k_in]
                }
                labels[vertex] = max(gains, key=gains.get)
                sigma_tot[labels[vertex]] += k
                converged &= labels[vertex] == prev_label
        if len(set(labels.values())) == len(labels):
            return level.quality()
        level = level.contracted()


def distinct_contacts(events):
    """Deduplicate the events and return ``src, dst, weight`` for each valid ``add``."""
    return valid_edges(
        (src, dst, weight)
        for _, src, dst, op, weight, _, _ in set(events)
        if op == "add"
    )


def apply_events(rows, events):
    """Replay the deduplicated events in event-time order and return the final weight of each directed edge."""
    weights = Counter()
    for src, dst, weight in valid_edges(rows):
        weights[src, dst] += weight
    timestamped_events = [event for event in set(events) if event[5] is not None]
    for _, src, dst, op, weight, _, _ in sorted(
        timestamped_events, key=lambda event: (event[5], event[0])
    ):
        if op == "remove":
            del weights[src, dst]
        elif op == "add":
            weights.update(
                {(src, dst): delta for _, _, delta in valid_edges([(src, dst, weight)])}
            )
    return [(src, dst, weight) for (src, dst), weight in weights.items()]


def area_under_roc(positives, negatives):
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
