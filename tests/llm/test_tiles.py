"""Test that skewed groups split into bounded tiles covering each host-guest pair exactly once."""

from collections import Counter, defaultdict

from careloom.llm.tiles import TILE_KEYS, Tiling

TILING = Tiling(["team"], ["id"], limit=10)


def count_tile_pairs(tiled_df):
    tiles = defaultdict(list)
    for row in tiled_df.collect():
        tiles[row.team, *(row[name] for name in TILE_KEYS)].append(row)
    assert max(map(len, tiles.values())) <= 4 * TILING.limit
    return Counter(
        (host.id, guest.id)
        for tile in tiles.values()
        for host in tile
        for guest in tile
        if host.is_host and guest.is_guest
    )


def test_each_host_guest_pair_occurs_once(spark):
    role_exprs = "id % 2 = 0 AS is_host", "id % 3 > 0 AS is_guest"
    df = spark.range(100).selectExpr("id", "if(id < 90, 0, id) AS team", *role_exprs)
    expected = [
        (host, guest) for host in range(0, 90, 2) for guest in range(90) if guest % 3
    ]
    assert count_tile_pairs(TILING.in_tiles(df)) == Counter(expected)


def test_probe_rows_pair_with_all_slices_except_their_own(spark):
    sliced_df = TILING.in_slices(spark.range(60).selectExpr("id", "0 AS team"))
    slice_by_id = dict(sliced_df.select("id", "slice").collect())
    expected = [
        (h, g) for h in range(60) for g in range(25) if slice_by_id[h] != slice_by_id[g]
    ]
    assert count_tile_pairs(
        TILING.visits(sliced_df, sliced_df.filter("id < 25"))
    ) == Counter(expected)
