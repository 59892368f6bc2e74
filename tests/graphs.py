"""Small synthetic graphs and change logs for the tests."""

import random
from datetime import datetime, timedelta
from itertools import combinations

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

# Thirteen vertices with non-contiguous ids, four triangles and two components.
TWO_COMPONENTS = [
    (src, dst)
    for src, neighbors in {
        0: (2, 3, 4, 5),
        1: (2, 4, 7),
        2: (4, 5, 6),
        3: (7,),
        5: (7,),
        6: (7,),
        8: (9, 14, 15),
        9: (12, 14),
    }.items()
    for dst in neighbors
]

DIAMOND = [(0, 1), (0, 2), (1, 3), (2, 3)]
DUPLICATES_AND_LOOPS = [(1, 2), (1, 2), (2, 1), (2, 3), (1, 3), (3, 3), (4, 4)]
TWO_TRIANGLES = [(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5)]
BARBELL = [*TWO_TRIANGLES, (2, 3)]

# Rows with a null endpoint or a non-positive weight, which add no edges or vertices.
INVALID_EDGES = [
    (None, 900, 1),
    (901, None, 2),
    (None, None, None),
    (902, 903, 0),
    (904, 1, -5),
]


def path_graph(n_vertices, start=0):
    return [(vertex, vertex + 1) for vertex in range(start, start + n_vertices - 1)]


def clique_ring(n_cliques, size=5):
    cliques = [
        pair
        for i in range(n_cliques)
        for pair in combinations(range(size * i, size * (i + 1)), 2)
    ]
    return cliques + [
        (size * (i + 1) - 1, size * (i + 1) % (size * n_cliques))
        for i in range(n_cliques)
    ]


def make_messy_graph(seed=1, n_groups=3, group_size=6):
    """Generate weighted communities around a hub vertex.

    Includes a pendant path, a disconnected component, extreme ids, self-loops, duplicates and invalid rows.
    """
    rng = random.Random(seed)
    n_members = n_groups * group_size
    groups = [
        range(1 + group_size * i, 1 + group_size * (i + 1)) for i in range(n_groups)
    ]
    pairs = [
        rng.sample(pair, 2)
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.55
    ]
    pairs += [(member, 0) for member in range(1, n_members + 1, 2)]
    pairs += [rng.sample(range(1, n_members + 1), 2) for _ in range(n_groups)]
    pairs += [
        *path_graph(4, start=n_members),
        (2, LARGEST_ID),
        (LARGEST_ID, SMALLEST_ID),
        (SMALLEST_ID, 3),
    ]
    pairs += [(-1, -2), (-2, -3), (-7, -7), (0, 0), (4, 4)]
    edges = [(src, dst, rng.choice([None, 1, 1, 2, 5])) for src, dst in pairs]
    return (
        edges
        + edges[::5]
        + [(dst, src, 3) for src, dst, _ in edges[::7]]
        + INVALID_EDGES
    )


MESSY_EDGES = make_messy_graph()

# In order: the hub, a community member, the end of the pendant path, a vertex in the disconnected component,
# a vertex with only a self-loop, a duplicate, a null and an id that is not in the graph.
MESSY_ROOTS = [0, 8, 21, -1, -7, 8, None, 999]

# Approximate communities for MESSY_EDGES, with conflicting rows, a null, an id that is not in the graph
# and a label that collides with the id of an unassigned vertex.
MESSY_MEMBERSHIPS = [
    *((member, 100 + member // 7) for member in range(18)),
    (3, 99),
    (3, 100),
    (18, None),
    (19, 20),
    (-1, 101),
    (999, 100),
]


def make_messy_events(seed=2, n_events=150, n_vertices=12):
    """Generate a three-month change log with tied timestamps, late events, duplicates, unknown operations and nulls."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    events = []
    for event_id in range(n_events):
        event_time = datetime(2025, 1, 20) + timedelta(
            days=rng.choice([0, 1, 6, 7, 14, 45]), hours=rng.choice([0, 23])
        )
        events.append(
            (
                event_id,
                maybe_null(rng.randrange(n_vertices)),
                maybe_null(0 if rng.random() < 1 / 3 else rng.randrange(n_vertices)),
                rng.choice(["add"] * 14 + ["remove"] * 5 + ["ADD", "remove ", None]),
                rng.choice([None, 1, 1, 2, 2, 7, 0, -1]),
                maybe_null(event_time),
                event_time + timedelta(hours=rng.choice([0, 0, 1, 48, 49, 200])),
            )
        )
    events += rng.sample(events, n_events // 5)
    rng.shuffle(events)
    return events


MESSY_EVENTS = make_messy_events()
