"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np


def metres(lon, lat):
    """Project to Lambert-93: GRS80, parallels 44° and 49°, origin (3°, 46.5°)."""
    semi_major_axis = 6378137.0
    flattening = 1 / 298.257222101
    e = np.sqrt(flattening * (2 - flattening))

    def isometric_latitude(degrees):
        sine = np.sin(np.radians(degrees))
        return np.arctanh(sine) - e * np.arctanh(e * sine)

    def parallel_radius(degrees):
        return (
            semi_major_axis
            * np.cos(np.radians(degrees))
            / np.sqrt(1 - (e * np.sin(np.radians(degrees))) ** 2)
        )

    n = np.log(parallel_radius(44) / parallel_radius(49)) / (
        isometric_latitude(49) - isometric_latitude(44)
    )

    def radius(degrees):
        return (
            parallel_radius(44)
            / n
            * np.exp(n * (isometric_latitude(44) - isometric_latitude(degrees)))
        )

    angle = n * np.radians(lon - 3)
    return 700000 + radius(lat) * np.sin(angle), 6600000 + radius(46.5) - radius(
        lat
    ) * np.cos(angle)


def to_degrees(x, y):
    """Invert `metres` by fixed-point iteration. Only valid within the region."""
    lon = np.full_like(x, 2.5)
    lat = np.full_like(y, 48.7)
    for _ in range(12):
        easting, northing = metres(lon, lat)
        lon = lon + (x - easting) / 73_500
        lat = lat + (y - northing) / 111_200
    return lon, lat


def distance_matrix(a, b):
    """Return the pairwise distances between the `x`, `y` points of two pandas DataFrames."""
    return np.hypot(
        *(a[axis].to_numpy()[:, None] - b[axis].to_numpy() for axis in "xy")
    )


def z_scores(features):
    return ((features - features.mean()) / features.std(ddof=0)).to_numpy()


def within_cluster_cost(points, labels):
    return sum(
        ((points[labels == c] - points[labels == c].mean(0)) ** 2).sum()
        for c in set(labels)
    )


def best_kmeans_cost(points, k):
    """Return the lowest cost of ten runs of k-means++ and Lloyd's algorithm, each to convergence."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels, previous = np.zeros(len(points)), None
        while not np.array_equal(labels, previous):
            previous, labels = labels, ((points[:, None] - centroids) ** 2).sum(
                axis=2
            ).argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(within_cluster_cost(points, labels))
    return min(costs)


def reference_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def points_in_shape(shape, x, y):
    """Return a mask of the points strictly inside a shape, by ray casting against every edge."""
    is_odd, is_on_boundary = np.zeros((2, len(x)), bool)
    for ring in (ring for polygon in shape for ring in polygon):
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            is_odd ^= ((ay > y) != (by > y)) & ((side > 0) == (by > ay))
            is_on_boundary |= (side == 0) & (
                (x - ax) * (x - bx) + (y - ay) * (y - by) <= 0
            )
    return is_odd & ~is_on_boundary


def _signed_area(vertices):
    x, y = (vertices - vertices[:1]).T
    return (x[:-1] @ y[1:] - y[:-1] @ x[1:]) / 2


def _signed_rings(shape, origin=0):
    """Yield each ring with the sign that makes its area positive for shells, negative for holes."""
    for polygon in shape:
        for ring_index, vertices in enumerate(
            np.array(ring) - origin for ring in polygon
        ):
            yield vertices, np.sign(_signed_area(vertices)) * (-1 if ring_index else 1)


def shape_area(shape):
    return sum(sign * _signed_area(vertices) for vertices, sign in _signed_rings(shape))


def _clip_to_half_plane(vertices, a, b):
    """Clip a closed ring to the left of the line from `a` to `b` (Sutherland-Hodgman)."""
    sides = (vertices - a) @ [a[1] - b[1], b[0] - a[0]]
    crosses = sides[:-1] * sides[1:] < 0
    fractions = sides[:-1] / np.where(crosses, -np.diff(sides), 1)
    intersections = vertices[:-1] + np.diff(vertices, axis=0) * fractions[:, None]
    clipped = np.stack([vertices[:-1], intersections], axis=1)[
        np.column_stack([sides[:-1] >= 0, crosses])
    ]
    return np.concatenate([clipped, clipped[:1]])


def reference_intersection_area(first, second):
    """Return the intersection area, by clipping `second` to a fan triangulation of `first`."""
    origin, total = second[0][0][0], 0
    rings = list(_signed_rings(second, origin))
    for fan, fan_sign in _signed_rings(first, origin):
        for triangle in (fan[[0, i, i + 1, 0]] for i in range(1, len(fan) - 2)):
            orientation = int(np.sign(_signed_area(triangle)))
            for vertices, sign in rings * abs(orientation):
                for a, b in zip(triangle[::orientation], triangle[::orientation][1:]):
                    vertices = _clip_to_half_plane(vertices, a, b)
                total += fan_sign * orientation * sign * _signed_area(vertices)
    return total
