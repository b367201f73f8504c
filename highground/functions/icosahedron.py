"""Geometry of an aperture-7 hexagonal grid on the icosahedron, with the same layout as H3.

Each face has a planar coordinate system with the face centre at the origin, in which cell ``(q, r)`` lies at
the complex number ``q + r * OMEGA``. All geometry is derived from the icosahedron's orientation.
"""

from __future__ import annotations

import cmath
import math
from functools import cached_property
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

# Orientation in radians: the centre of one face, and the bearing from it to one of the face's vertices.
FACE_LAT = 0.803582649718989942
FACE_LON = 1.248397419617396099
CORNER_BEARING = 5.619958268523939882

OMEGA = cmath.exp(1j * math.pi / 3)


class FaceTransform(NamedTuple):
    """The rotation (``turn``) and translation (``shift``) that unfold a face into the plane of face ``onto``."""

    onto: int
    turn: complex
    shift: complex

    def apply(self, position: complex) -> complex:
        return self.turn * position + self.shift


def axial(position: complex) -> tuple[int, int]:
    """Convert a cell centre to axial coordinates ``(q, r)``."""
    r = round(position.imag / OMEGA.imag)
    return round(position.real - r / 2), r


def _compute_vertices() -> np.ndarray:
    """Return the twelve vertices as unit vectors: a pole, its five neighbours, and their antipodes."""
    cos_lat = math.cos(FACE_LAT)
    up = np.array(
        [cos_lat * math.cos(FACE_LON), cos_lat * math.sin(FACE_LON), math.sin(FACE_LAT)]
    )
    east = np.array([-math.sin(FACE_LON), math.cos(FACE_LON), 0])
    heading = (
        math.cos(CORNER_BEARING) * np.cross(up, east) + math.sin(CORNER_BEARING) * east
    )
    centre_to_corner = math.atan(3 - math.sqrt(5))
    edge = math.atan(2)
    pole = math.cos(centre_to_corner) * up + math.sin(centre_to_corner) * heading
    back = math.sin(centre_to_corner) * up - math.cos(centre_to_corner) * heading
    angles = np.radians(36 + 72 * np.arange(5))[:, None]
    ring = math.cos(edge) * pole + math.sin(edge) * (
        np.cos(angles) * back + np.sin(angles) * np.cross(pole, back)
    )
    return np.vstack([pole, ring, -pole, -ring])


VERTICES = _compute_vertices()
# Vertex indices of each face, in anticlockwise order as seen from outside.
FACES = [
    (a, b, c) if np.linalg.det(VERTICES[[a, b, c]]) > 0 else (a, c, b)
    for a, b, c in combinations(range(12), 3)
    if all(VERTICES[i] @ VERTICES[j] > 0 for i, j in combinations((a, b, c), 2))
]


class IcosahedralGrid:
    """The grid at a single odd resolution. The twelve cells on the icosahedron's vertices are pentagons."""

    def __init__(self, resolution: int) -> None:
        if resolution not in (1, 3, 5, 7, 9):
            raise ValueError(
                f"the resolution must be odd and at most 9, not {resolution}"
            )
        first_corner = (6 - 2 * OMEGA) * 7 ** (resolution // 2)
        self.corners = [first_corner * OMEGA ** (2 * i) for i in range(3)]
        self.radius = abs(first_corner)

    def projection(self, face: int) -> np.ndarray:
        """Return a face's gnomonic projection matrix, which maps a unit vector to ``(x * w, y * w, w)``."""
        corner_matrix = np.array(
            [[corner.real, corner.imag, 1] for corner in self.corners]
        ).T
        return corner_matrix @ np.linalg.inv(VERTICES[list(FACES[face])].T)

    @cached_property
    def weights(self) -> list[tuple[int, int, int]]:
        """Per-corner ``(a, b, c)`` such that ``a + b*q + c*r`` is 0 on the opposite edge and positive inside."""
        return [
            (q * q + q * r + r * r, 2 * q + r, q + 2 * r)
            for q, r in map(axial, self.corners)
        ]

    def owners(self, face: int) -> list[FaceTransform]:
        """Return the transform to a cell's owning face, for each possible position relative to this face's edges.

        A cell belongs to the face that contains its centre; on an edge or a vertex, the lowest face index wins.
        The list is ordered by the signs of the three weights, each from -1 to 1, with the last varying fastest.
        """
        return [self._owner(face, signs) for signs in product((-1, 0, 1), repeat=3)]

    def unfoldings(self, face: int) -> list[FaceTransform]:
        """Return the transforms from a face to itself and every face it touches, going both ways around each vertex."""
        fans = (
            self._fan(face, vertex, direction, 3)
            for vertex in FACES[face]
            for direction in (1, -1)
        )
        return list(
            {
                (t.onto, axial(t.turn), axial(t.shift)): t for fan in fans for t in fan
            }.values()
        )

    def neighbourhoods(self) -> dict[tuple[int, int, int], set[tuple[int, int, int]]]:
        """Map every cell ``(face, q, r)`` to itself and its neighbours. Only practical at low resolutions."""
        coord_range = range(
            -math.ceil(1.2 * self.radius), math.ceil(1.2 * self.radius) + 1
        )
        cells, cell_index = [], {}
        for face in range(len(FACES)):
            transforms = self.unfoldings(face)
            for q, r in product(coord_range, coord_range):
                weights = [a + b * q + c * r for a, b, c in self.weights]
                if min(weights) >= 0 and self._owner(face, weights).onto == face:
                    cells.append((face, q, r))
                    for t in transforms:
                        cell_index.setdefault(
                            (t.onto, *axial(t.apply(q + r * OMEGA))), set()
                        ).add((face, q, r))
        offsets = [(0, 0), *(axial(OMEGA**i) for i in range(6))]
        return {
            (face, q, r): set().union(
                *(cell_index.get((face, q + dq, r + dr), ()) for dq, dr in offsets)
            )
            for face, q, r in cells
        }

    def _owner(self, face: int, weights) -> FaceTransform:
        min_idx = int(np.argmin(weights))
        max_idx = int(np.argmax(weights))
        if sorted(weights)[1] <= 0:
            return min(
                self._fan(face, FACES[face][max_idx], 1, 4), key=lambda t: t.onto
            )
        identity, adjacent = self._fan(face, FACES[face][(min_idx + 1) % 3], 1, 1)
        return (
            adjacent
            if weights[min_idx] < 0 or (weights[min_idx] == 0 and adjacent.onto < face)
            else identity
        )

    def _fan(
        self, face: int, vertex: int, direction: int, depth: int
    ) -> list[FaceTransform]:
        """Return the transforms from a face to itself and the next ``depth`` faces around one of its vertices."""
        chain = [FaceTransform(face, 1, 0)]
        for _ in range(depth):
            current = FACES[chain[-1].onto]
            edge = (vertex, current[(current.index(vertex) + direction) % 3])
            adjacent = next(
                other for other in FACES if other != current and set(edge) < set(other)
            )
            (a, b), (c, d) = (
                [self.corners[corners.index(end)] for end in edge]
                for corners in (current, adjacent)
            )
            rot = (d - c) / (b - a)
            chain.append(
                FaceTransform(
                    FACES.index(adjacent),
                    rot * chain[-1].turn,
                    rot * (chain[-1].shift - a) + c,
                )
            )
        return chain
