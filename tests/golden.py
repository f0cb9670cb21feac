"""A small hand-checked fleet: three cabs, fourteen pings, known results.

All rows are invented. Times are 2008 in UTC; distances use R = 6371.009 km.
"""

# cab_id, lat, lng, occ, ts, distance_km, pickup, dropoff (the last three are expected values)
GOLDEN = [
    ("new_alpha", "37.75", "-122.40", 0, 1211184000, 0.0, 0, 0),
    ("new_alpha", "37.76", "-122.40", 1, 1211184600, 1.111951, 1, 0),
    ("new_alpha", "37.77", "-122.40", 1, 1211184900, 1.111951, 0, 0),
    ("new_alpha", "37.77", "-122.41", 0, 1211185200, 0.878970, 0, 1),
    ("new_alpha", "37.77", "-122.41", 1, 1211185800, 0.0, 1, 0),
    ("new_alpha", "37.78", "-122.42", 0, 1211188200, 1.417363, 0, 1),
    ("new_bravo", "37.70", "-122.45", 1, 1211788800, 0.0, 0, 0),
    ("new_bravo", "37.71", "-122.45", 0, 1211789100, 1.111951, 0, 1),
    ("new_bravo", "37.71", "-122.45", 1, 1211789400, 0.0, 1, 0),
    ("new_bravo", "37.72", "-122.45", 0, 1214467200, 1.111951, 0, 1),
    ("new_bravo", "37.72", "-122.45", 1, 1214467500, 0.0, 1, 0),
    ("new_bravo", "37.73", "-122.45", 0, 1214467920, 1.111951, 0, 1),
    ("new_bravo", "37.73", "-122.45", 1, 1214468820, 0.0, 1, 0),
    ("new_charlie", "37.80", "-122.41", 1, 1212278399, 0.0, 0, 0),
]

# segment_id -> (kind, duration_s, in longest_idle, in longest_idle_strict)
SEGMENTS = {
    "new_alpha_1211184600": ("trip", 600, True, False),
    "new_alpha_1211185200": ("idle", 600, True, True),
    "new_alpha_1211185800": ("trip", 2400, False, False),
    "new_bravo_1211789100": ("idle", 300, True, True),
    "new_bravo_1211789400": ("trip", 2677800, False, False),
    "new_bravo_1214467200": ("idle", 300, True, False),
    "new_bravo_1214467500": ("trip", 420, False, False),
    "new_bravo_1214467920": ("idle", 900, True, True),
}


def write_archive(folder: str) -> str:
    """Write one ``<cab>.txt`` per cab, newest line first, plus an index file."""
    import os
    os.makedirs(folder, exist_ok=True)
    by_cab: dict[str, list] = {}
    for cab, lat, lng, occ, ts, *_ in GOLDEN:
        by_cab.setdefault(cab, []).append(f"{lat} {lng} {occ} {ts}")
    for cab, lines in by_cab.items():
        with open(os.path.join(folder, f"{cab}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(reversed(lines)) + "\n")
    with open(os.path.join(folder, "_cabs.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(by_cab) + "\n")
    return folder


def trace_rows() -> list[tuple[str, str]]:
    """The golden archive as ``(path, line)`` rows, index file included."""
    rows = [(f"traces/{cab}.txt", f"{lat} {lng} {occ} {ts}") for cab, lat, lng, occ, ts, *_ in GOLDEN]
    rows += [("traces/_cabs.txt", cab) for cab in ("new_alpha", "new_bravo", "new_charlie")]
    return rows
