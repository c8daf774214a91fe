"""Vectorised H3 grid geometry in NumPy: points to cells, centres, boundaries, areas.

No H3 library is available, so this module implements the grid from its
published definition: an icosahedron with 20 faces, each carrying a gnomonic
projection and a hexagonal IJK lattice; aperture-7 refinement that alternates
between the face's axes (even levels, "Class II") and axes rotated by
``atan(sqrt(3) / 5)`` (odd levels, "Class III"); 122 base cells.

The face centres, the azimuth of each face's i-axis and the home face of the
42 base cells that lie on more than one face are stated as constants.
Everything else - icosahedron vertices, which face lies across each face edge
and how its axes are turned, the base-cell numbering (by descending latitude
of the level-0 lattice points) and each base cell's position and orientation
on every face - is derived from them at import time by the rules in the
``_derive_*`` functions below.

All public functions take and return NumPy arrays and work on whole Arrow
batches; Spark calls them through the ``pandas_udf`` wrappers in
:mod:`hexloom.functions.geo`.
"""

from __future__ import annotations

import functools
import math

import numpy as np

EARTH_RADIUS_KM = 6371.007180918475
_EPS = 1e-16
_SQRT3_2 = math.sqrt(3.0) / 2.0
_SQRT7 = math.sqrt(7.0)
_RSQRT7 = 1.0 / _SQRT7
# Rotation between Class II and Class III axes.
_AP7_ROT = math.atan(math.sqrt(3.0) / 5.0)
# Gnomonic length of one level-0 lattice unit: (3 - sqrt(5)) / 2.
_RES0_U = (3.0 - math.sqrt(5.0)) / 2.0
_FLT_EPS = float(np.finfo(np.float32).eps)

# Icosahedron face centres of the H3 grid, (latitude, longitude) in radians, faces 0-19.
FACE_CENTER_GEO = np.array(
    [
        (0.803582649718989942, 1.248397419617396099),
        (1.307747883455638156, 2.536945009877921159),
        (1.054751253523952054, -1.347517358900396623),
        (0.600191595538186799, -0.450603909469755746),
        (0.491715428198773866, 0.401988202911306943),
        (0.172745327415618701, 1.678146885280433686),
        (0.605929321571350690, 2.953923329812411617),
        (0.427370518328979641, -1.888876200336285401),
        (-0.079066118549212831, -0.733429513380867741),
        (-0.230961644455383637, 0.506495587332349035),
        (0.079066118549212831, 2.408163140208925497),
        (0.230961644455383637, -2.635097066257444203),
        (-0.172745327415618701, -1.463445768309359553),
        (-0.605929321571350690, -0.187669323777381622),
        (-0.427370518328979641, 1.252716453253507838),
        (-0.600191595538186799, 2.690988744120037492),
        (-0.491715428198773866, -2.739604450678486295),
        (-1.054751253523952054, 1.794075294689396615),
        (-1.307747883455638156, -0.604647643711872080),
        (-0.803582649718989942, -1.893195233972397139),
    ]
)

# Azimuth (radians, clockwise from north) from each face centre along the face's i-axis, faces 0-19.
FACE_AXIS_AZ = np.array(
    [
        5.619958268523939882,
        5.760339081714187279,
        0.780213654393430055,
        0.430469363979999913,
        6.130269123335111400,
        2.692877706530642877,
        2.982963003477243874,
        3.532912002790141181,
        3.494305004259568154,
        3.003214169499538391,
        5.930472956509811562,
        0.138378484090254847,
        0.448714947059150361,
        0.158629650112549365,
        5.891865957979238535,
        2.711123289609793325,
        3.294508837434268316,
        2.361378999196363184,
        3.664438879055192436,
        3.804819692245439833,
    ]
)

# Base cells that are pentagons (they sit on the icosahedron's 12 vertices).
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

# Directions of the seven digits as IJK unit vectors (digit 0 is the centre).
_UNIT = np.array([(0, 0, 0), (0, 0, 1), (0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1), (1, 1, 0)], dtype=np.int64)
_DIGIT_CCW = np.array([0, 5, 3, 1, 6, 4, 2, 7], dtype=np.int64)
_DIGIT_CW = np.array([0, 3, 6, 2, 5, 1, 4, 7], dtype=np.int64)
_K_DIGIT = 1
_IK_DIGIT = 5
_IJ, _KI, _JK = 1, 2, 3

# ---------------------------------------------------------------------------
# IJK lattice arithmetic (vectorised; coordinates are int64 arrays)


def _normalize(i, j, k):
    i, j, k = np.asarray(i, np.int64).copy(), np.asarray(j, np.int64).copy(), np.asarray(k, np.int64).copy()
    m = i < 0
    j[m] -= i[m]; k[m] -= i[m]; i[m] = 0
    m = j < 0
    i[m] -= j[m]; k[m] -= j[m]; j[m] = 0
    m = k < 0
    i[m] -= k[m]; j[m] -= k[m]; k[m] = 0
    lo = np.minimum(np.minimum(i, j), k)
    m = lo > 0
    i[m] -= lo[m]; j[m] -= lo[m]; k[m] -= lo[m]
    return i, j, k


def _combine(i, j, k, iv, jv, kv):
    return _normalize(
        i * iv[0] + j * jv[0] + k * kv[0],
        i * iv[1] + j * jv[1] + k * kv[1],
        i * iv[2] + j * jv[2] + k * kv[2],
    )


def _rot60ccw(i, j, k):
    return _combine(i, j, k, (1, 1, 0), (0, 1, 1), (1, 0, 1))


def _rot60cw(i, j, k):
    return _combine(i, j, k, (1, 0, 1), (1, 1, 0), (0, 1, 1))


def _down_ap7(i, j, k):
    return _combine(i, j, k, (3, 0, 1), (1, 3, 0), (0, 1, 3))


def _down_ap7r(i, j, k):
    return _combine(i, j, k, (3, 1, 0), (0, 3, 1), (1, 0, 3))


def _down_ap3(i, j, k):
    return _combine(i, j, k, (2, 0, 1), (1, 2, 0), (0, 1, 2))


def _down_ap3r(i, j, k):
    return _combine(i, j, k, (2, 1, 0), (0, 2, 1), (1, 0, 2))


def _round_half_away(x):
    return np.where(x >= 0, np.floor(x + 0.5), np.ceil(x - 0.5)).astype(np.int64)


def _up_ap7(i, j, k):
    a, b = i - k, j - k
    return _normalize(_round_half_away((3 * a - b) / 7.0), _round_half_away((a + 2 * b) / 7.0), np.zeros_like(a))


def _up_ap7r(i, j, k):
    a, b = i - k, j - k
    return _normalize(_round_half_away((2 * a + b) / 7.0), _round_half_away((3 * b - a) / 7.0), np.zeros_like(a))


def _ijk_to_hex2d(i, j, k):
    a, b = (i - k).astype(float), (j - k).astype(float)
    return a - 0.5 * b, b * _SQRT3_2


def _hex2d_to_ijk(x, y):
    """Nearest lattice point of a hex2d position (the hexagon containing it)."""
    a1, a2 = np.abs(x), np.abs(y)
    x2 = a2 / _SQRT3_2
    x1 = a1 + x2 / 2.0
    m1 = np.floor(x1).astype(np.int64)
    m2 = np.floor(x2).astype(np.int64)
    r1 = x1 - m1
    r2 = x2 - m2
    i = np.empty_like(m1)
    j = np.empty_like(m2)
    lo = r1 < 0.5
    third = r1 < 1.0 / 3.0
    c = lo & third
    j[c] = np.where(r2[c] < (1.0 + r1[c]) / 2.0, m2[c], m2[c] + 1)
    i[c] = m1[c]
    c = lo & ~third
    j[c] = np.where(r2[c] < (1.0 - r1[c]), m2[c], m2[c] + 1)
    i[c] = np.where(((1.0 - r1[c]) <= r2[c]) & (r2[c] < 2.0 * r1[c]), m1[c] + 1, m1[c])
    two3 = r1 < 2.0 / 3.0
    c = ~lo & two3
    j[c] = np.where(r2[c] < (1.0 - r1[c]), m2[c], m2[c] + 1)
    i[c] = np.where(((2.0 * r1[c] - 1.0) < r2[c]) & (r2[c] < (1.0 - r1[c])), m1[c], m1[c] + 1)
    c = ~lo & ~two3
    j[c] = np.where(r2[c] < r1[c] / 2.0, m2[c], m2[c] + 1)
    i[c] = m1[c] + 1
    k = np.zeros_like(i)
    # fold across the axes back into the right quadrant
    neg = x < 0
    even = (j % 2) == 0
    c = neg & even
    i[c] = i[c] - 2 * (i[c] - j[c] // 2)
    c = neg & ~even
    i[c] = i[c] - (2 * (i[c] - (j[c] + 1) // 2) + 1)
    c = y < 0
    i[c] = i[c] - (2 * j[c] + 1) // 2
    j[c] = -j[c]
    return _normalize(i, j, k)


# ---------------------------------------------------------------------------
# Sphere <-> face planes


def _to_xyz(lat, lng):
    cl = np.cos(lat)
    return np.stack([cl * np.cos(lng), cl * np.sin(lng), np.sin(lat)], axis=-1)


_FACE_XYZ = _to_xyz(FACE_CENTER_GEO[:, 0], FACE_CENTER_GEO[:, 1])


def _pos_angle(a):
    a = np.asarray(a, dtype=float)
    out = np.where(a < 0, a + 2 * math.pi, a)
    return np.where(out >= 2 * math.pi, out - 2 * math.pi, out)


def _azimuth(lat1, lng1, lat2, lng2):
    return np.arctan2(
        np.cos(lat2) * np.sin(lng2 - lng1),
        np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(lng2 - lng1),
    )


def _wrap(lng):
    lng = np.asarray(lng, dtype=float).copy()
    while np.any(lng > math.pi):
        lng[lng > math.pi] -= 2 * math.pi
    while np.any(lng < -math.pi):
        lng[lng < -math.pi] += 2 * math.pi
    return lng


def _az_distance(lat1, lng1, az, dist):
    """Point at azimuth ``az`` and angular distance ``dist`` from ``(lat1, lng1)``."""
    az = _pos_angle(az)
    lat1 = np.broadcast_to(lat1, az.shape).astype(float)
    lng1 = np.broadcast_to(lng1, az.shape).astype(float)
    dist = np.broadcast_to(dist, az.shape).astype(float)
    lat = np.empty_like(az)
    lng = np.empty_like(az)
    small = dist < _EPS
    north = (az < _EPS) & ~small
    south = (np.abs(az - math.pi) < _EPS) & ~small & ~north
    gen = ~small & ~north & ~south
    lat[small] = lat1[small]
    lng[small] = lng1[small]
    for m, sign in ((north, 1.0), (south, -1.0)):
        if np.any(m):
            la = lat1[m] + sign * dist[m]
            ln = _wrap(lng1[m])
            pole_n = np.abs(la - math.pi / 2) < _EPS
            pole_s = np.abs(la + math.pi / 2) < _EPS
            la = np.where(pole_n, math.pi / 2, np.where(pole_s, -math.pi / 2, la))
            ln = np.where(pole_n | pole_s, 0.0, ln)
            lat[m] = la
            lng[m] = ln
    if np.any(gen):
        a, d, p, q = az[gen], dist[gen], lat1[gen], lng1[gen]
        s = np.clip(np.sin(p) * np.cos(d) + np.cos(p) * np.sin(d) * np.cos(a), -1.0, 1.0)
        la = np.arcsin(s)
        pole_n = np.abs(la - math.pi / 2) < _EPS
        pole_s = np.abs(la + math.pi / 2) < _EPS
        with np.errstate(divide="ignore", invalid="ignore"):
            sinlng = np.clip(np.sin(a) * np.sin(d) / np.cos(la), -1.0, 1.0)
            coslng = np.clip((np.cos(d) - np.sin(p) * np.sin(la)) / np.cos(p) / np.cos(la), -1.0, 1.0)
        ln = _wrap(q + np.arctan2(sinlng, coslng))
        la = np.where(pole_n, math.pi / 2, np.where(pole_s, -math.pi / 2, la))
        ln = np.where(pole_n | pole_s, 0.0, ln)
        lat[gen] = la
        lng[gen] = ln
    return lat, lng


def _geo_to_hex2d(lat, lng, res):
    """Face and hex2d position of points at ``res`` (radians in)."""
    p = _to_xyz(lat, lng)
    d2 = ((p[:, None, :] - _FACE_XYZ[None, :, :]) ** 2).sum(axis=-1)
    face = np.argmin(d2, axis=1)
    sqd = d2[np.arange(len(face)), face]
    r = np.arccos(np.clip(1.0 - sqd * 0.5, -1.0, 1.0))
    fc = FACE_CENTER_GEO[face]
    theta = _pos_angle(FACE_AXIS_AZ[face] - _pos_angle(_azimuth(fc[:, 0], fc[:, 1], lat, lng)))
    res = np.broadcast_to(res, face.shape)
    odd = (res % 2) == 1
    theta = np.where(odd, _pos_angle(theta - _AP7_ROT), theta)
    r = np.tan(r) / _RES0_U * np.power(_SQRT7, res)
    x = r * np.cos(theta)
    y = r * np.sin(theta)
    tiny = r < _EPS
    return face, np.where(tiny, 0.0, x), np.where(tiny, 0.0, y)


def _hex2d_to_geo(x, y, face, res, substrate):
    """Inverse gnomonic projection of hex2d positions on ``face`` at ``res``."""
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    res = np.broadcast_to(res, r.shape)
    odd = (res % 2) == 1
    r = r * np.power(_RSQRT7, res)
    if substrate:
        r = r / 3.0
        r = np.where(odd, r * _RSQRT7, r)
    r = np.arctan(r * _RES0_U)
    if not substrate:
        theta = np.where(odd, _pos_angle(theta + _AP7_ROT), theta)
    az = _pos_angle(FACE_AXIS_AZ[face] - theta)
    fc = FACE_CENTER_GEO[face]
    lat, lng = _az_distance(fc[:, 0], fc[:, 1], az, r)
    tiny = np.hypot(x, y) < _EPS
    return np.where(tiny, fc[:, 0], lat), np.where(tiny, fc[:, 1], lng)


# ---------------------------------------------------------------------------
# Derived tables


def _max_dim(res):
    return 2 * 7 ** (res // 2)


_CORNERS = {0: (2, 0, 0), 1: (0, 2, 0), 2: (0, 0, 2)}  # i, j, k vertices at level 0
_EDGE_CORNERS = {_IJ: (0, 1), _KI: (2, 0), _JK: (1, 2)}


def _corner_points():
    out = np.zeros((20, 3, 3))
    for f in range(20):
        for c, ijk in _CORNERS.items():
            x, y = _ijk_to_hex2d(*[np.array([v]) for v in ijk])
            la, ln = _hex2d_to_geo(x, y, np.array([f]), 0, False)
            out[f, c] = _to_xyz(la, ln)[0]
    return out


def _rot_n(ijk, n):
    i, j, k = (np.array([v]) for v in ijk)
    for _ in range(n % 6):
        i, j, k = _rot60ccw(i, j, k)
    return int(i[0]), int(j[0]), int(k[0])


def _norm1(ijk):
    i, j, k = _normalize(*(np.array([v]) for v in ijk))
    return int(i[0]), int(j[0]), int(k[0])


def _sub(a, b):
    return _norm1((a[0] - b[0], a[1] - b[1], a[2] - b[2]))


def _derive_face_neighbors():
    """For each face and edge: the face across it, its axis turn and lattice offset.

    Faces sharing an edge share its two icosahedron vertices.  Matching each
    vertex's corner on both faces fixes the 60-degree turn ``n`` between their
    axes and the translation ``t`` with ``ijk_g = rot^n(ijk_f) + t`` (in level-0
    units), the transform that carries lattice points across the edge.
    """
    corners = _corner_points()
    face = np.zeros((20, 4), np.int64)
    rot = np.zeros((20, 4), np.int64)
    trans = np.zeros((20, 4, 3), np.int64)
    for f in range(20):
        face[f, 0] = f
        for d, (c1, c2) in _EDGE_CORNERS.items():
            p1, p2 = corners[f, c1], corners[f, c2]
            found = None
            for g in range(20):
                if g == f:
                    continue
                m1 = [c for c in range(3) if np.linalg.norm(corners[g, c] - p1) < 1e-9]
                m2 = [c for c in range(3) if np.linalg.norm(corners[g, c] - p2) < 1e-9]
                if m1 and m2:
                    found = (g, m1[0], m2[0])
            g, d1, d2 = found
            vf = _sub(_CORNERS[c2], _CORNERS[c1])
            vg = _sub(_CORNERS[d2], _CORNERS[d1])
            n = next(n for n in range(6) if _rot_n(vf, n) == vg)
            r1 = _rot_n(_CORNERS[c1], n)
            t = _sub(_CORNERS[d1], r1)
            face[f, d], rot[f, d], trans[f, d] = g, n, t
    return face, rot, trans


_NB_FACE, _NB_ROT, _NB_TRANS = _derive_face_neighbors()
_ADJ_DIR = np.full((20, 20), -1, np.int64)
for _f in range(20):
    _ADJ_DIR[_f, _f] = 0
    for _d in (_IJ, _KI, _JK):
        _ADJ_DIR[_f, _NB_FACE[_f, _d]] = _d

_LEVEL0_POSITIONS = [
    (0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 1, 1), (1, 0, 1), (2, 0, 0), (0, 2, 0), (0, 0, 2),
]


def _derive_base_cells():
    """Base-cell centres and every ``(face, ijk)`` at which each base cell sits.

    The 122 level-0 lattice points of the 20 faces (centre, three interior
    points, three edge midpoints shared by two faces and three vertices
    shared by five faces) are numbered by descending latitude.
    """
    pts: list[np.ndarray] = []
    geo: list[tuple[float, float]] = []
    reps: list[list[tuple[int, tuple[int, int, int]]]] = []
    for f in range(20):
        for ijk in _LEVEL0_POSITIONS:
            x, y = _ijk_to_hex2d(*(np.array([v]) for v in ijk))
            la, ln = _hex2d_to_geo(x, y, np.array([f]), 0, False)
            p = _to_xyz(la, ln)[0]
            for n, q in enumerate(pts):
                if np.linalg.norm(q - p) < 1e-9:
                    reps[n].append((f, ijk))
                    break
            else:
                pts.append(p)
                geo.append((float(la[0]), float(ln[0])))
                reps.append([(f, ijk)])
    order = sorted(range(len(pts)), key=lambda n: (-geo[n][0], geo[n][1]))
    return [reps[n] for n in order], np.array([geo[n] for n in order])


_BASE_REPS, _BASE_GEO = _derive_base_cells()

# Home face of each base cell that lies on more than one face (edge midpoints
# and pentagons); every other base cell lies on one face only.  The home face
# fixes the axes in which a base cell's digits are written.
SHARED_BASE_CELL_HOME_FACE = {
    1: 2, 4: 0, 5: 1, 11: 1, 13: 3, 14: 11, 19: 2, 22: 0, 24: 10, 28: 4, 30: 0,
    35: 11, 38: 12, 39: 6, 40: 7, 43: 3, 49: 14, 52: 10, 53: 4, 54: 12, 58: 13,
    63: 6, 67: 5, 68: 16, 69: 8, 72: 7, 78: 15, 81: 14, 82: 13, 83: 5, 86: 9,
    91: 19, 93: 16, 97: 8, 99: 19, 102: 17, 107: 9, 108: 15, 110: 18, 116: 18,
    117: 19, 120: 17,
}

_IS_PENT = np.zeros(128, bool)
_IS_PENT[list(PENTAGONS)] = True
_HOME = np.zeros((122, 4), np.int64)
for _b, _reps in enumerate(_BASE_REPS):
    _want = SHARED_BASE_CELL_HOME_FACE.get(_b, _reps[0][0])
    _face, _ijk = next(r for r in _reps if r[0] == _want)
    _HOME[_b] = (_face, *_ijk)
_OFF_CENTRE = _HOME[:, 1:].any(axis=1)
_REP_INDEX = {(f, ijk): b for b, reps in enumerate(_BASE_REPS) for (f, ijk) in reps}


# ---------------------------------------------------------------------------
# Face overage (moving lattice points that fall beyond a face edge)

_NO_OVERAGE, _FACE_EDGE, _NEW_FACE = 0, 1, 2


def _rot_ccw_n(i, j, k, n):
    n = np.asarray(n) % 6
    for t in range(5):
        m = n > t
        if not np.any(m):
            break
        ri, rj, rk = _rot60ccw(i[m], j[m], k[m])
        i, j, k = i.copy(), j.copy(), k.copy()
        i[m], j[m], k[m] = ri, rj, rk
    return i, j, k


def _adjust_overage(face, i, j, k, res, pent_leading4, substrate):
    """Move points beyond their face's edge onto the neighbouring face (one step)."""
    face, i, j, k = face.copy(), i.copy(), j.copy(), k.copy()
    res = np.broadcast_to(res, face.shape)
    max_dim = 2 * np.power(7, res // 2) * (3 if substrate else 1)
    scale = np.power(7, res // 2) * (3 if substrate else 1)
    s = i + j + k
    ov = np.zeros(face.shape, np.int64)
    if substrate:
        ov[s == max_dim] = _FACE_EDGE
    over = s > max_dim
    if np.any(over):
        ov[over] = _NEW_FACE
        d = np.where(k > 0, np.where(j > 0, _JK, _KI), _IJ)
        fix = over & (d == _KI) & np.broadcast_to(pent_leading4, face.shape)
        if np.any(fix):
            ti, tj, tk = _rot60cw(i[fix] - max_dim[fix], j[fix], k[fix])
            i[fix], j[fix], k[fix] = ti + max_dim[fix], tj, tk
        f0 = face[over]
        dd = d[over]
        oi, oj, ok = _rot_ccw_n(i[over], j[over], k[over], _NB_ROT[f0, dd])
        tr = _NB_TRANS[f0, dd] * scale[over][:, None]
        oi, oj, ok = _normalize(oi + tr[:, 0], oj + tr[:, 1], ok + tr[:, 2])
        face[over], i[over], j[over], k[over] = _NB_FACE[f0, dd], oi, oj, ok
        if substrate:
            ov[over & ((i + j + k) == max_dim)] = _FACE_EDGE
    return face, i, j, k, ov


# ---------------------------------------------------------------------------
# Cell ids

_DIGIT_SHIFT = np.array([0] + [3 * (15 - r) for r in range(1, 16)], dtype=np.int64)
_LOW45 = (1 << 45) - 1


def _digits_of(cells):
    cells = np.asarray(cells, np.int64)
    return np.stack([(cells >> _DIGIT_SHIFT[r]) & 7 if r else np.zeros_like(cells) for r in range(16)], axis=1)


def _pack(base, res, digits):
    cell = (np.int64(1) << np.int64(59)) | (res.astype(np.int64) << 52) | (base.astype(np.int64) << 45)
    for r in range(1, 16):
        cell = cell | (digits[:, r].astype(np.int64) << _DIGIT_SHIFT[r])
    return cell


def _leading(digits, res):
    out = np.zeros(len(digits), np.int64)
    found = np.zeros(len(digits), bool)
    for r in range(1, 16):
        d = digits[:, r]
        m = ~found & (r <= res) & (d != 0)
        out[m] = d[m]
        found |= m
    return out


def _rotate_digits(digits, res, table, mask):
    d = digits.copy()
    for r in range(1, 16):
        m = mask & (r <= res)
        d[m, r] = table[d[m, r]]
    return d


def _rotate_pent_ccw(digits, res, mask, table=_DIGIT_CCW):
    d = digits.copy()
    found = np.zeros(len(d), bool)
    for r in range(1, 16):
        m = mask & (r <= res)
        d[m, r] = table[d[m, r]]
        first = m & ~found & (d[:, r] != 0)
        found |= first
        again = first & (d[:, r] == _K_DIGIT)
        if np.any(again):
            d = _rotate_digits(d, res, table, again)
    return d


def _unit_digit(i, j, k):
    i, j, k = _normalize(i, j, k)
    out = np.full(i.shape, 7, np.int64)
    for dgt in range(7):
        u = _UNIT[dgt]
        out[(i == u[0]) & (j == u[1]) & (k == u[2])] = dgt
    return out


def _ijk_walk_up(i, j, k, res):
    """Digits of lattice points at ``res`` and their level-0 lattice position."""
    n = len(i)
    digits = np.full((n, 16), 7, np.int64)
    digits[:, 0] = 0
    i, j, k = i.copy(), j.copy(), k.copy()
    for r in range(int(res.max()) if n else 0, 0, -1):
        m = res >= r
        if not np.any(m):
            continue
        up = _up_ap7 if r % 2 == 1 else _up_ap7r
        down = _down_ap7 if r % 2 == 1 else _down_ap7r
        pi, pj, pk = up(i[m], j[m], k[m])
        ci, cj, ck = down(pi, pj, pk)
        digits[m, r] = _unit_digit(i[m] - ci, j[m] - cj, k[m] - ck)
        i[m], j[m], k[m] = pi, pj, pk
    return digits, i, j, k


def _face_ijk_to_cells(face, i, j, k, res, table_base, table_rot, cw_offset):
    res = np.broadcast_to(res, face.shape).astype(np.int64)
    digits, i0, j0, k0 = _ijk_walk_up(i, j, k, res)
    ok = (i0 <= 2) & (j0 <= 2) & (k0 <= 2)
    ci, cj, ck = np.minimum(i0, 2), np.minimum(j0, 2), np.minimum(k0, 2)
    base = table_base[face, ci, cj, ck]
    rot = table_rot[face, ci, cj, ck]
    pent = _IS_PENT[base]
    lead_k = pent & (_leading(digits, res) == _K_DIGIT)
    cw = cw_offset[base, face]
    digits = _rotate_digits(digits, res, _DIGIT_CW, lead_k & cw)
    digits = _rotate_digits(digits, res, _DIGIT_CCW, lead_k & ~cw)
    for t in range(5):
        m = rot > t
        if not np.any(m):
            break
        digits = np.where((m & pent)[:, None], _rotate_pent_ccw(digits, res, m & pent), digits)
        digits = np.where((m & ~pent)[:, None], _rotate_digits(digits, res, _DIGIT_CCW, m & ~pent), digits)
    cells = _pack(base, res, digits)
    return np.where(ok, cells, 0)


def _axial_down(a, b, r):
    """A lattice position ``(i - k, j - k)`` at level ``r - 1`` in the finer lattice of level ``r``."""
    return (2 * a + b, 3 * b - a) if r % 2 == 1 else (3 * a - b, a + 2 * b)


@functools.lru_cache(maxsize=16)
def _axial_tables(res):
    """Lattice positions at ``res`` of the base cells' centres, and the steps that each run of five digits adds."""
    a, b = _HOME[:, 1] - _HOME[:, 3], _HOME[:, 2] - _HOME[:, 3]
    for r in range(1, res + 1):
        a, b = _axial_down(a, b, r)
    steps = []
    runs = np.arange(1 << 15, dtype=np.int32)
    for first in range(1, res + 1, 5):
        x, y = np.zeros_like(runs), np.zeros_like(runs)
        for r in range(first, res + 1):
            x, y = _axial_down(x, y, r)
            if r < first + 5:
                unit = _UNIT.astype(np.int32)[((runs >> 3 * (first + 4 - r)) & 7) % 7]
                x, y = x + unit[:, 0] - unit[:, 2], y + unit[:, 1] - unit[:, 2]
        steps.append((np.int64(30 - 3 * (first - 1)), x, y))
    return a, b, steps


def _leading_of_level(cells, res):
    """The first digit other than 0 of cells of level ``res``, 0 for none."""
    used = (cells & _LOW45) >> np.int64(45 - 3 * res)
    place = 3 * ((np.frexp(used.astype(float))[1] - 1) // 3)
    return (used >> np.maximum(place, 0)) & 7


def _level_to_face_ijk(cells, res):
    """Face and lattice coordinates of the centres of cells that are all of level ``res``.

    Steps between lattice positions add up, so looking up the sums of five
    levels at once replaces a walk over the levels.  Only cells beyond the edge
    of their home face are then carried onto the next face, and only cells near
    the gap of a pentagon's missing sector are walked to.
    """
    base = (cells >> 45) & 127
    home_a, home_b, steps = _axial_tables(res)
    a, b = home_a[base], home_b[base]
    for shift, x, y in steps:
        run = (cells >> shift) & 32767
        a += x[run]
        b += y[run]
    low = np.minimum(np.minimum(a, b), 0)
    face, i, j, k = _HOME[base, 0], a - low, b - low, -low
    odd = res % 2
    if odd:
        a, b = _axial_down(a, b, 2)
        low = np.minimum(np.minimum(a, b), 0)
    beyond = a + b - 3 * low > _max_dim(res + odd)
    pent = _IS_PENT[base]
    over = np.nonzero(beyond & _OFF_CENTRE[base] & ~pent)[0] if res else []
    if len(over):
        low = low[over]
        f, x, y, z, _ = _adjust_overage(
            face[over], a[over] - low, b[over] - low, -low, np.full(len(over), res + odd), False, False
        )
        face[over] = f
        i[over], j[over], k[over] = _up_ap7r(x, y, z) if odd else (x, y, z)
    if pent.any():
        walk = np.nonzero(pent & (beyond | (_leading_of_level(cells, res) == _IK_DIGIT)))[0]
        face[walk], i[walk], j[walk], k[walk] = _walk_to_face_ijk(cells[walk])
    return face, i, j, k


def _cells_to_face_ijk(cells):
    """Face and lattice coordinates of cell centres, and the cells' levels."""
    cells = np.asarray(cells, np.int64)
    res = (cells >> 52) & 15
    levels = np.nonzero(np.bincount(res))[0].tolist()
    if len(levels) == 1:
        return *_level_to_face_ijk(cells, levels[0]), res
    out = np.empty((4, len(cells)), np.int64)
    for level in levels:
        at = np.nonzero(res == level)[0]
        out[:, at] = _level_to_face_ijk(cells[at], level)
    return *out, res


def _walk_to_face_ijk(cells):
    """Face and lattice coordinates of the centres of any cells (the home-face walk plus overage)."""
    res = (cells >> 52) & 15
    base = (cells >> 45) & 127
    digits = _digits_of(cells)
    pent = _IS_PENT[base]
    lead = _leading(digits, res)
    digits = _rotate_digits(digits, res, _DIGIT_CW, pent & (lead == _IK_DIGIT))
    lead = _leading(digits, res)
    home = _HOME[base]
    face, i, j, k = home[:, 0].copy(), home[:, 1].copy(), home[:, 2].copy(), home[:, 3].copy()
    possible = ~(~pent & ((res == 0) | ((i == 0) & (j == 0) & (k == 0))))
    for r in range(1, 16):
        m = res >= r
        if not np.any(m):
            break
        down = _down_ap7 if r % 2 == 1 else _down_ap7r
        di, dj, dk = down(i[m], j[m], k[m])
        u = _UNIT[digits[m, r] % 7] * (digits[m, r] < 7)[:, None]
        i[m], j[m], k[m] = _normalize(di + u[:, 0], dj + u[:, 1], dk + u[:, 2])
    if np.any(possible):
        idx = np.nonzero(possible)[0]
        f, a, b, c, r = face[idx], i[idx], j[idx], k[idx], res[idx]
        odd = (r % 2) == 1
        if np.any(odd):
            a2, b2, c2 = _down_ap7r(a[odd], b[odd], c[odd])
            a, b, c = a.copy(), b.copy(), c.copy()
            a[odd], b[odd], c[odd] = a2, b2, c2
        adj = r + odd
        f2, a2, b2, c2, ov = _adjust_overage(f, a, b, c, adj, pent[idx] & (lead[idx] == 4), False)
        moved = ov != _NO_OVERAGE
        again = moved & pent[idx]
        while np.any(again):
            f3, a3, b3, c3, ov3 = _adjust_overage(f2[again], a2[again], b2[again], c2[again], adj[again], False, False)
            f2[again], a2[again], b2[again], c2[again] = f3, a3, b3, c3
            sub = np.nonzero(again)[0]
            again = np.zeros_like(again)
            again[sub[ov3 != _NO_OVERAGE]] = True
        back = moved & odd
        if np.any(back):
            a2[back], b2[back], c2[back] = _up_ap7r(a2[back], b2[back], c2[back])
        keep = ~moved
        face[idx] = np.where(keep, f, f2)
        i[idx] = np.where(keep, i[idx], a2)
        j[idx] = np.where(keep, j[idx], b2)
        k[idx] = np.where(keep, k[idx], c2)
    return face, i, j, k


def _derive_base_cell_tables():
    """Base cell and axis turn for every level-0 lattice position of every face.

    Positions beyond a face's edges are first carried onto the neighbouring
    face to find their base cell.  The turn ``n`` (and, for a pentagon, whether
    a digit path into its deleted sector is turned clockwise on this face) is
    the one under which the level-2 descendants of the position map back to
    themselves through the cell id: encoding with the table and decoding from
    the home face must agree.  For positions on the face, only descendants on
    the face are tested, since across a pentagon's vertex the faces' lattices
    do not continue into each other.  Among equally good choices the smallest
    turn without the clockwise rule is taken.
    """
    base = np.zeros((20, 3, 3, 3), np.int64)
    entries = []
    for f in range(20):
        for a in range(3):
            for b in range(3):
                for c in range(3):
                    ni, nj, nk = _norm1((a, b, c))
                    ff, fi, fj, fk, _ = _adjust_overage(
                        np.array([f]), np.array([ni]), np.array([nj]), np.array([nk]), np.array([0]), False, False
                    )
                    key = (int(ff[0]), (int(fi[0]), int(fj[0]), int(fk[0])))
                    base[f, a, b, c] = _REP_INDEX.get(key, 0)
                    if min(a, b, c) == 0:
                        entries.append((f, a, b, c))
    d1, d2 = np.meshgrid(np.arange(7), np.arange(7), indexing="ij")
    d1, d2 = d1.ravel(), d2.ravel()
    cols = {k: [] for k in ("f", "i", "j", "k", "e")}
    for e, (f, a, b, c) in enumerate(entries):
        i, j, k = (np.full(49, v, np.int64) for v in (a, b, c))
        i, j, k = _down_ap7(i, j, k)
        i, j, k = _normalize(i + _UNIT[d1, 0], j + _UNIT[d1, 1], k + _UNIT[d1, 2])
        i, j, k = _down_ap7r(i, j, k)
        i, j, k = _normalize(i + _UNIT[d2, 0], j + _UNIT[d2, 1], k + _UNIT[d2, 2])
        keep = (i + j + k) <= _max_dim(2) if a + b + c <= 2 else np.ones(49, bool)
        for name, v in (("f", np.full(49, f)), ("i", i), ("j", j), ("k", k), ("e", np.full(49, e))):
            cols[name].append(v[keep])
    f, i, j, k, e = (np.concatenate(cols[n]) for n in ("f", "i", "j", "k", "e"))
    tf, ti, tj, tk, _ = _adjust_overage(f, i, j, k, np.full(len(f), 2), False, False)
    want_lat, want_lng = _hex2d_to_geo(*_ijk_to_hex2d(ti, tj, tk), tf, 2, False)
    bad = {}
    for n in range(6):
        for cwf in (False, True):
            rot = np.full((20, 3, 3, 3), n, np.int64)
            cw = np.full((128, 20), cwf)
            cells = _face_ijk_to_cells(f, i, j, k, 2, base, rot, cw)
            gf, gi, gj, gk, _ = _cells_to_face_ijk(cells)
            got_lat, got_lng = _hex2d_to_geo(*_ijk_to_hex2d(gi, gj, gk), gf, 2, False)
            miss = (np.abs(got_lat - want_lat) + np.abs(np.sin(got_lng - want_lng))) > 1e-9
            bad[(n, cwf)] = np.bincount(e, weights=miss, minlength=len(entries))
    rot = np.zeros((20, 3, 3, 3), np.int64)
    cw = np.zeros((128, 20), bool)
    for idx, (f, a, b, c) in enumerate(entries):
        ok = [(n, cwf) for cwf in (False, True) for n in range(6) if bad[(n, cwf)][idx] == 0]
        if not ok:
            raise RuntimeError(f"no consistent axis turn for face {f} position {(a, b, c)}")
        n, cwf = min(ok, key=lambda t: (t[1], t[0]))
        rot[f, a, b, c] = n
        if cwf:
            cw[base[f, a, b, c], f] = True
    # positions that are not in normal form share the entry of their normal form
    for f in range(20):
        for a in range(3):
            for b in range(3):
                for c in range(3):
                    if min(a, b, c) > 0:
                        na, nb, nc = _norm1((a, b, c))
                        rot[f, a, b, c] = rot[f, na, nb, nc]
    return base, rot, cw


_BC_TABLE, _BC_ROT, _CW_OFFSET = _derive_base_cell_tables()


# ---------------------------------------------------------------------------
# Public API (degrees in and out, int64 cell ids)


def latlng_to_cell(lat_deg, lng_deg, res) -> np.ndarray:
    """The cell at ``res`` containing each point; latitudes are clamped to the poles."""
    lat = np.radians(np.clip(np.asarray(lat_deg, float), -90.0, 90.0))
    lng = np.radians(np.asarray(lng_deg, float))
    res = np.broadcast_to(np.asarray(res, np.int64), lat.shape)
    if lat.size == 0:
        return np.zeros(0, np.int64)
    face, x, y = _geo_to_hex2d(lat, lng, res)
    i, j, k = _hex2d_to_ijk(x, y)
    return _face_ijk_to_cells(face, i, j, k, res, _BC_TABLE, _BC_ROT, _CW_OFFSET)


def cell_to_latlng(cells) -> tuple[np.ndarray, np.ndarray]:
    """Centres of cells as ``(lat, lng)`` in degrees."""
    cells = np.asarray(cells, np.int64)
    if cells.size == 0:
        return np.zeros(0), np.zeros(0)
    face, i, j, k, res = _cells_to_face_ijk(cells)
    lat, lng = _hex2d_to_geo(*_ijk_to_hex2d(i, j, k), face, res, False)
    return np.degrees(lat), np.degrees(lng)


def is_pentagon(cells) -> np.ndarray:
    cells = np.asarray(cells, np.int64)
    res = (cells >> 52) & 15
    return _IS_PENT[(cells >> 45) & 127] & (_leading(_digits_of(cells), res) == 0)


_HEX_VERTS_II = np.array([(2, 1, 0), (1, 2, 0), (0, 2, 1), (0, 1, 2), (1, 0, 2), (2, 0, 1)], np.int64)
_HEX_VERTS_III = np.array([(5, 4, 0), (1, 5, 0), (0, 5, 4), (0, 1, 5), (4, 0, 5), (5, 0, 1)], np.int64)


def _intersect(p0x, p0y, p1x, p1y, p2x, p2y, p3x, p3y):
    s1x, s1y = p1x - p0x, p1y - p0y
    s2x, s2y = p3x - p2x, p3y - p2y
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((s2x * (p0y - p2y) - s2y * (p0x - p2x)) / (-s2x * s1y + s1x * s2y)).astype(np.float32).astype(float)
    return p0x + t * s1x, p0y + t * s1y


def _face_edge(direction, max_dim):
    """Endpoints (in substrate hex2d) of the face edge in ``direction`` (IJ, JK or KI)."""
    v0 = (3.0 * max_dim, np.zeros_like(max_dim, dtype=float))
    v1 = (-1.5 * max_dim, 3.0 * _SQRT3_2 * max_dim)
    v2 = (-1.5 * max_dim, -3.0 * _SQRT3_2 * max_dim)
    ij = direction == _IJ
    jk = direction == _JK
    ax = np.where(ij, v0[0], np.where(jk, v1[0], v2[0]))
    ay = np.where(ij, v0[1], np.where(jk, v1[1], v2[1]))
    bx = np.where(ij, v1[0], np.where(jk, v2[0], v0[0]))
    by = np.where(ij, v1[1], np.where(jk, v2[1], v0[1]))
    return ax, ay, bx, by


def _boundary_slots(cells):
    """Boundary points in slots: vertex ``v`` at slot ``2v``, an edge-crossing point after it at ``2v + 1``.

    Returns ``(lat, lng, present)`` arrays of shape ``(n, 12)`` in radians.
    """
    cells = np.asarray(cells, np.int64)
    n = len(cells)
    lat = np.zeros((n, 12))
    lng = np.zeros((n, 12))
    present = np.zeros((n, 12), bool)
    if n == 0:
        return lat, lng, present
    face, i, j, k, res = _cells_to_face_ijk(cells)
    pent = is_pentagon(cells)
    odd = (res % 2) == 1
    ci, cj, ck = _down_ap3(i, j, k)
    ci, cj, ck = _down_ap3r(ci, cj, ck)
    if np.any(odd):
        a, b, c = _down_ap7r(ci[odd], cj[odd], ck[odd])
        ci, cj, ck = ci.copy(), cj.copy(), ck.copy()
        ci[odd], cj[odd], ck[odd] = a, b, c
    adj = res + odd
    max_dim = 2 * np.power(7, adj // 2)
    nv = np.where(pent, 5, 6)
    verts = np.where(odd[:, None, None], _HEX_VERTS_III[None], _HEX_VERTS_II[None])
    vi = np.empty((n, 6), np.int64)
    vj = np.empty((n, 6), np.int64)
    vk = np.empty((n, 6), np.int64)
    for v in range(6):
        vi[:, v], vj[:, v], vk[:, v] = _normalize(ci + verts[:, v, 0], cj + verts[:, v, 1], ck + verts[:, v, 2])
    # vertices moved onto the face they lie on
    af = np.empty((n, 6), np.int64)
    ai = np.empty((n, 6), np.int64)
    aj = np.empty((n, 6), np.int64)
    ak = np.empty((n, 6), np.int64)
    aov = np.empty((n, 6), np.int64)
    for v in range(6):
        f2, i2, j2, k2, ov = _adjust_overage(face, vi[:, v], vj[:, v], vk[:, v], adj, False, True)
        again = pent & (ov == _NEW_FACE)
        while np.any(again):
            f3, i3, j3, k3, ov3 = _adjust_overage(f2[again], i2[again], j2[again], k2[again], adj[again], False, True)
            f2[again], i2[again], j2[again], k2[again], ov[again] = f3, i3, j3, k3, ov3
            again = pent & (ov == _NEW_FACE)
        af[:, v], ai[:, v], aj[:, v], ak[:, v], aov[:, v] = f2, i2, j2, k2, ov
    for v in range(6):
        use = v < nv
        x, y = _ijk_to_hex2d(ai[:, v], aj[:, v], ak[:, v])
        la, ln = _hex2d_to_geo(x, y, af[:, v], adj, True)
        lat[:, 2 * v] = la
        lng[:, 2 * v] = ln
        present[:, 2 * v] = use
    # points where an edge crosses an icosahedron edge (odd levels only)
    for v in range(1, 7):
        cur = np.where(pent, v % 5, v % 6)
        last = np.where(pent, (v - 1) % 5, (v - 1) % 6)
        valid = odd & (v <= nv)
        if not np.any(valid):
            continue
        rows = np.arange(n)
        cf, lf = af[rows, cur], af[rows, last]
        # hexagons: only when the face changes and the last vertex is not on a face edge
        hex_need = valid & ~pent & (cf != lf) & (aov[rows, last] != _FACE_EDGE)
        if np.any(hex_need):
            r = np.nonzero(hex_need)[0]
            x0, y0 = _ijk_to_hex2d(vi[r, last[r]], vj[r, last[r]], vk[r, last[r]])
            x1, y1 = _ijk_to_hex2d(vi[r, cur[r]], vj[r, cur[r]], vk[r, cur[r]])
            face2 = np.where(lf[r] == face[r], cf[r], lf[r])
            d = _ADJ_DIR[face[r], face2]
            ex0, ey0, ex1, ey1 = _face_edge(d, max_dim[r].astype(float))
            ix, iy = _intersect(x0, y0, x1, y1, ex0, ey0, ex1, ey1)
            at_vertex = ((np.abs(x0 - ix) < _FLT_EPS) & (np.abs(y0 - iy) < _FLT_EPS)) | (
                (np.abs(x1 - ix) < _FLT_EPS) & (np.abs(y1 - iy) < _FLT_EPS)
            )
            la, ln = _hex2d_to_geo(ix, iy, face[r], adj[r], True)
            slot = 2 * (v - 1) + 1
            lat[r, slot] = la
            lng[r, slot] = ln
            present[r, slot] = ~at_vertex
        pent_need = valid & pent
        if np.any(pent_need):
            r = np.nonzero(pent_need)[0]
            tf = af[r, cur[r]]
            lfa = lf[r]
            x0, y0 = _ijk_to_hex2d(ai[r, last[r]], aj[r, last[r]], ak[r, last[r]])
            d_back = _ADJ_DIR[tf, lfa]
            d_back = np.where(d_back < 0, 0, d_back)
            nf = _NB_FACE[tf, d_back]
            ti, tj, tk = _rot_ccw_n(ai[r, cur[r]], aj[r, cur[r]], ak[r, cur[r]], _NB_ROT[tf, d_back])
            sc = (np.power(7, adj[r] // 2) * 3)[:, None]
            tr = _NB_TRANS[tf, d_back] * sc
            ti, tj, tk = _normalize(ti + tr[:, 0], tj + tr[:, 1], tk + tr[:, 2])
            x1, y1 = _ijk_to_hex2d(ti, tj, tk)
            d = _ADJ_DIR[nf, tf]
            ex0, ey0, ex1, ey1 = _face_edge(d, max_dim[r].astype(float))
            ix, iy = _intersect(x0, y0, x1, y1, ex0, ey0, ex1, ey1)
            la, ln = _hex2d_to_geo(ix, iy, nf, adj[r], True)
            slot = 2 * (v - 1) + 1
            lat[r, slot] = la
            lng[r, slot] = ln
            present[r, slot] = True
    return lat, lng, present


def cell_boundary(cells) -> list[np.ndarray]:
    """Each cell's boundary as an ``(m, 2)`` array of ``(lat, lng)`` degrees, counter-clockwise."""
    lat, lng, present = _boundary_slots(cells)
    out = []
    for r in range(len(lat)):
        m = present[r]
        out.append(np.stack([np.degrees(lat[r, m]), np.degrees(lng[r, m])], axis=1))
    return out


def _haversine(lat1, lng1, lat2, lng2):
    sl = np.sin((lat2 - lat1) / 2.0)
    sn = np.sin((lng2 - lng1) / 2.0)
    a = sl * sl + np.cos(lat1) * np.cos(lat2) * sn * sn
    return 2.0 * np.arctan2(np.sqrt(a), np.sqrt(np.clip(1.0 - a, 0.0, None)))


def _compress(lat, lng, present):
    """Shift present boundary points left so each row is a contiguous ring of ``count`` points."""
    order = np.argsort(~present, axis=1, kind="stable")
    rows = np.arange(len(lat))[:, None]
    return lat[rows, order], lng[rows, order], present.sum(axis=1)


def cell_area_rads2(cells) -> np.ndarray:
    """Spherical area (steradians) as a fan of triangles from the centre over the boundary."""
    cells = np.asarray(cells, np.int64)
    if cells.size == 0:
        return np.zeros(0)
    clat, clng = cell_to_latlng(cells)
    clat, clng = np.radians(clat), np.radians(clng)
    lat, lng, cnt = _compress(*_boundary_slots(cells))
    area = np.zeros(len(cells))
    for s in range(12):
        use = s < cnt
        nxt = np.where(s + 1 < cnt, s + 1, 0)
        rows = np.arange(len(cells))
        alat, alng = lat[:, s], lng[:, s]
        blat, blng = lat[rows, nxt], lng[rows, nxt]
        a = _haversine(alat, alng, blat, blng)
        b = _haversine(blat, blng, clat, clng)
        c = _haversine(clat, clng, alat, alng)
        sp = (a + b + c) / 2.0
        with np.errstate(invalid="ignore"):
            t = 4.0 * np.arctan(np.sqrt(np.clip(
                np.tan(sp / 2.0) * np.tan((sp - a) / 2.0) * np.tan((sp - b) / 2.0) * np.tan((sp - c) / 2.0), 0.0, None)))
        area += np.where(use, t, 0.0)
    return area


def cell_area_km2(cells) -> np.ndarray:
    return cell_area_rads2(cells) * EARTH_RADIUS_KM * EARTH_RADIUS_KM


BEYOND = 0.2
"""How far behind an edge its neighbour is looked up, as a share of the way from the centre to the edge."""


def across_edges(cells) -> tuple[np.ndarray, np.ndarray]:
    """The cells on the other side of each edge: ``(row, cell)`` with the row of the cell they lie next to.

    A short step behind the middle of an edge, seen from the cell's centre,
    lies the cell on its other side.  Where a solid edge of the grid bends a
    cell's edge, both parts are looked up.  Working on the sphere needs no
    special cases at poles, the antimeridian or pentagons.
    """
    cells = np.asarray(cells, np.int64)
    lat, lng, count = _compress(*_boundary_slots(cells))
    slots = np.arange(12)[None, :]
    row, slot = np.nonzero(slots < count[:, None])
    after = np.where(slot + 1 < count[row], slot + 1, 0)
    centre = _to_xyz(*(np.radians(v)[row] for v in cell_to_latlng(cells)))
    middle = (_to_xyz(lat[row, slot], lng[row, slot]) + _to_xyz(lat[row, after], lng[row, after])) / 2
    x, y, z = (middle * (1 + BEYOND) - centre * BEYOND).T
    to_lat, to_lng = np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))
    return row, latlng_to_cell(to_lat, (to_lng + 180.0) % 360.0 - 180.0, (cells[row] >> 52) & 15)


def edge_lengths_rads(cells) -> np.ndarray:
    """Length of each of the cell's 6 edges (5 for pentagons; NaN in the last slot), edge-crossing points included."""
    lat, lng, present = _boundary_slots(cells)
    pent = is_pentagon(cells)
    n = len(lat)
    out = np.full((n, 6), np.nan)
    for v in range(6):
        nxt = np.where(pent, (v + 1) % 5, (v + 1) % 6)
        rows = np.arange(n)
        a_lat, a_lng = lat[:, 2 * v], lng[:, 2 * v]
        b_lat, b_lng = lat[rows, 2 * nxt], lng[rows, 2 * nxt]
        mid = present[:, 2 * v + 1]
        m_lat, m_lng = lat[:, 2 * v + 1], lng[:, 2 * v + 1]
        direct = _haversine(a_lat, a_lng, b_lat, b_lng)
        split = _haversine(a_lat, a_lng, m_lat, m_lng) + _haversine(m_lat, m_lng, b_lat, b_lng)
        length = np.where(mid, split, direct)
        out[:, v] = np.where(pent & (v == 5), np.nan, length)
    return out


def max_edge_deg(cells) -> np.ndarray:
    return np.degrees(np.nanmax(edge_lengths_rads(cells), axis=1)) if len(cells) else np.zeros(0)


def children_of(cells) -> np.ndarray:
    """All children one level finer, as a flat array (pentagon centres have 6)."""
    cells = np.asarray(cells, np.int64)
    res = ((cells >> 52) & 15) + 1
    shift = _DIGIT_SHIFT[np.minimum(res, 15)]
    base = (cells & ~(np.int64(15) << 52)) | (res << 52)
    kids = [(base & ~(np.int64(7) << shift)) | (np.int64(d) << shift) for d in range(7)]
    allk = np.stack(kids, axis=1).ravel()
    pent = np.repeat(is_pentagon(cells), 7)
    dig = np.tile(np.arange(7), len(cells))
    return allk[~(pent & (dig == 1))]


def res0_cells() -> np.ndarray:
    b = np.arange(122, dtype=np.int64)
    return (np.int64(1) << 59) | (b << 45) | _LOW45


# Sample spacing (degrees at level 0) of :func:`sample_cover`; the smallest
# inradius of any cell at level r is about 6.9 * 7^(-r/2) degrees.
COVER_SAMPLE_DEG_AT_RES0 = 3.0


def sample_cover(west: float, south: float, east: float, north: float, res: int) -> np.ndarray:
    """All cells at ``res`` whose centres lie in a longitude/latitude box.

    The box is sampled on rows and columns spaced below half the smallest
    inradius at ``res`` (box edges included), so every cell whose centre is
    inside contains a sample; candidates are then filtered by their centres.
    """
    if not (east >= west and north >= south):
        return np.zeros(0, np.int64)
    step = COVER_SAMPLE_DEG_AT_RES0 * 7.0 ** (-res / 2.0)
    n_rows = int(math.ceil((north - south) / step)) + 1
    lats = np.linspace(south, north, n_rows) if n_rows > 1 else np.array([south])
    n_cols = np.maximum(np.ceil((east - west) * np.cos(np.radians(lats)) / step).astype(np.int64) + 1, 2)
    lat_s = np.repeat(lats, n_cols)
    frac = np.concatenate([np.linspace(0.0, 1.0, m) for m in n_cols])
    lng_s = west + (east - west) * frac
    cand = np.unique(latlng_to_cell(lat_s, lng_s, res))
    cand = cand[cand != 0]
    la, ln = cell_to_latlng(cand)
    keep = (ln >= west) & (ln <= east) & (la >= south) & (la <= north)
    return cand[keep]


def spherical_polygon_area_km2(lat_deg: np.ndarray, lng_deg: np.ndarray) -> np.ndarray:
    """Area of polygons with great-circle edges, rows of vertices in order, as a fan from vertex 0."""
    lat = np.radians(np.asarray(lat_deg, float))
    lng = np.radians(np.asarray(lng_deg, float))
    total = np.zeros(lat.shape[0])
    for t in range(1, lat.shape[1] - 1):
        a = _haversine(lat[:, 0], lng[:, 0], lat[:, t], lng[:, t])
        b = _haversine(lat[:, t], lng[:, t], lat[:, t + 1], lng[:, t + 1])
        c = _haversine(lat[:, t + 1], lng[:, t + 1], lat[:, 0], lng[:, 0])
        s = (a + b + c) / 2.0
        total += 4.0 * np.arctan(np.sqrt(np.clip(
            np.tan(s / 2.0) * np.tan((s - a) / 2.0) * np.tan((s - b) / 2.0) * np.tan((s - c) / 2.0), 0.0, None)))
    return total * EARTH_RADIUS_KM * EARTH_RADIUS_KM


# A child's centre lies within 21.885 * 7^(-k/2) degrees of its parent's centre
# at level k (measured over every cell of levels 1-5, converging); 23 leaves a margin.
CHILD_DRIFT_DEG_AT_RES0 = 23.0


def drift_bound_deg(k, res):
    """Upper bound on the distance (degrees) from a level-``k`` centre to its descendants' centres at ``res``.

    The sum of the per-level bound over levels ``k + 1 .. res`` (triangle
    inequality along the chain of parents), a finite geometric series.
    """
    k = np.asarray(k, float)
    res = np.asarray(res, float)
    first = CHILD_DRIFT_DEG_AT_RES0 * np.power(7.0, -(k + 1.0) / 2.0)
    ratio = 1.0 / math.sqrt(7.0)
    total = first * (1.0 - np.power(ratio, np.maximum(res - k, 0.0))) / (1.0 - ratio)
    return np.where(res > k, total, 0.0)


def near_box(lat, lng, west, south, east, north, margin):
    """Whether points may lie within ``margin`` degrees of arc of boxes (exact when ``margin`` is 0)."""
    lat_ok = (lat >= south - margin) & (lat <= north + margin)
    far = np.maximum(np.abs(south), np.abs(north)) + margin
    sin_m = np.sin(np.radians(margin))
    cos_far = np.cos(np.radians(np.minimum(far, 90.0)))
    pos = margin > 0
    all_lng = pos & ((far >= 90.0) | (sin_m >= cos_far))
    with np.errstate(divide="ignore", invalid="ignore"):
        dl = np.where(pos, np.degrees(np.arcsin(np.minimum(sin_m / cos_far, 1.0))), 0.0)
    dl = np.nan_to_num(dl, nan=180.0)

    def within(x):
        return (x >= west - dl) & (x <= east + dl)

    return lat_ok & (all_lng | within(lng) | (pos & (within(lng - 360.0) | within(lng + 360.0))))


def cover_step(cells, res, west, south, east, north, depth: int = 2):
    """Descend up to ``depth`` levels below each row's cell, towards the row's level ``res``.

    At every level only children that may have descendants centred in the
    row's box are kept (exactly the centred ones at ``res``).  Returns
    ``(row_index, cell)`` arrays of the surviving cells, each either at ``res``
    or ``depth`` levels below its start.
    """
    row = np.arange(len(cells))
    cur = np.asarray(cells, np.int64)
    res = np.asarray(res).astype(np.int64)
    done_r, done_c = [], []
    for _ in range(depth):
        lv = (cur >> 52) & 15
        fin = lv >= res[row]
        done_r.append(row[fin])
        done_c.append(cur[fin])
        row, cur = row[~fin], cur[~fin]
        if len(cur) == 0:
            break
        # Boxes share many cells, whose children are located once.
        parents, which = np.unique(cur, return_inverse=True)
        kids = children_of(parents)
        la, ln = cell_to_latlng(kids)
        counts = np.where(is_pentagon(parents), 6, 7)
        first = np.cumsum(counts) - counts
        n = counts[which]
        row = np.repeat(row, n)
        kid = np.arange(len(row)) + np.repeat(first[which] - (np.cumsum(n) - n), n)
        margin = drift_bound_deg(((kids >> 52) & 15)[kid], res[row])
        keep = near_box(la[kid], ln[kid], west[row], south[row], east[row], north[row], margin)
        row, cur = row[keep], kids[kid[keep]]
    done_r.append(row)
    done_c.append(cur)
    return np.concatenate(done_r), np.concatenate(done_c)


def cover_seed(res, west, south, east, north):
    """Base cells that may have descendants at ``res`` in each row's box: ``(row_index, cell)``."""
    n = len(res)
    base = res0_cells()
    row = np.repeat(np.arange(n), 122)
    cells = np.tile(base, n)
    la, ln = cell_to_latlng(base)
    la, ln = np.tile(la, n), np.tile(ln, n)
    keep = near_box(la, ln, west[row], south[row], east[row], north[row], drift_bound_deg(0, res[row]))
    return row[keep], cells[keep]


def box_centres(west: float, south: float, east: float, north: float, res: int):
    """The cells of :func:`box_cover` with their centres: ``(cells, lat, lng)``."""
    if not (east >= west and north >= south):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
    _, cells = cover_seed(*(np.array([float(v)]) for v in (res, west, south, east, north)))
    lat, lng = cell_to_latlng(cells)
    for level in range(1, res + 1):
        cells = children_of(cells)
        lat, lng = cell_to_latlng(cells)
        keep = near_box(lat, lng, west, south, east, north, drift_bound_deg(level, res))
        cells, lat, lng = cells[keep], lat[keep], lng[keep]
    return cells, lat, lng


def box_cover(west: float, south: float, east: float, north: float, res: int) -> np.ndarray:
    """All cells at ``res`` whose centres lie in a longitude/latitude box, by pruned descent from the base cells."""
    return box_centres(west, south, east, north, res)[0]
