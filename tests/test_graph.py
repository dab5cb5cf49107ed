"""Test the graph algorithms against brute-force Python reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest
import regex
from pyspark.sql import functions as F

from grantmill.functions.geo import unit_vector
from grantmill.graph import people, queries
from grantmill.graph.components import connected_components
from grantmill.graph.proximity import cluster_by_distance
from grantmill.sources.tables import read_releases
from tests.support import (
    assert_rows,
    assignee,
    create_input_df,
    inventor,
    make_release,
    select,
    write_tables,
)


def load_teams(data_dir):
    return [
        team
        for team, in select(data_dir, "SELECT team FROM patents WHERE len(team) > 0")
    ]


def build_weighted_adjacency(teams):
    """Map each node to its neighbours, weighted by the number of teams they share."""
    adjacency = {node: Counter() for team in teams for node in team}
    for team in teams:
        for src, dst in itertools.permutations(set(team), 2):
            adjacency[src][dst] += 1
    return adjacency


def compute_shortest_distances(source, adjacency):
    distances, frontier = {source: 0}, [source]
    for node in frontier:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                frontier.append(neighbour)
    return distances


def expected_component_rows(teams):
    adjacency = build_weighted_adjacency(teams)
    rows_by_node = {}
    for node in sorted(adjacency):
        if node not in rows_by_node:
            members = compute_shortest_distances(node, adjacency)
            rows_by_node |= {member: (member, node, len(members)) for member in members}
    return list(rows_by_node.values())


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def expected_region_rows(locations):
    pairs = itertools.combinations_with_replacement(locations, 2)
    return expected_component_rows(
        [
            pair
            for pair in pairs
            if haversine_km(locations[pair[0]], locations[pair[1]]) <= 25
        ]
    )


def test_team_split_into_chunks_produces_each_edge_once(spark, tmp_path):
    team = sorted(f"i{member}" for member in range(201))
    data_dir = write_tables(
        tmp_path,
        patent_docs=[
            make_release(
                1, "p", inventors=[inventor(inventor_id) for inventor_id in team]
            )
        ],
    )
    expected = [
        (*pair, 1, 1 / 200, date(2021, 2, 2), date(2021, 2, 2))
        for pair in itertools.combinations(team, 2)
    ]
    assert_rows(queries.coinventor_edges(spark, data_dir), expected)


def test_connected_components(spark, data_dir):
    assert_rows(
        queries.coinventor_components(spark, data_dir),
        expected_component_rows(load_teams(data_dir)),
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(f"c{i:04}", f"c{i + 1:04}") for i in range(3000)]
    edges += [("hub", f"s{spoke}") for spoke in range(500)] + [
        ("alone", "alone"),
        ("", "s1"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node string, neighbour string")
    )
    assert_rows(components_df, expected_component_rows(edges))


def test_collaboration_distance(spark, data_dir):
    teams = load_teams(data_dir)
    adjacency = build_weighted_adjacency(teams)
    patent_counts = Counter(itertools.chain(*teams))
    distances = compute_shortest_distances(
        min(patent_counts, key=lambda node: (-patent_counts[node], node)), adjacency
    )

    def get_predecessor(node):
        predecessors = [
            neighbour
            for neighbour in adjacency[node]
            if node in distances and distances[neighbour] < distances[node]
        ]
        return min(predecessors, default=None)

    expected = [
        (node, distances.get(node), get_predecessor(node)) for node in adjacency
    ]
    assert_rows(queries.collaboration_distance(spark, data_dir), expected)


def test_pagerank(spark, data_dir):
    adjacency = build_weighted_adjacency(load_teams(data_dir))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        contributions = dict.fromkeys(adjacency, dangling_mass / len(adjacency))
        for node, edge_weights in adjacency.items():
            for neighbour, weight in edge_weights.items():
                contributions[neighbour] += scores[node] * weight / edge_weights.total()
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    expected = [(node, score, len(adjacency[node])) for node, score in scores.items()]
    assert_rows(queries.inventor_pagerank(spark, data_dir), expected)


def test_core_numbers(spark, data_dir):
    adjacency = build_weighted_adjacency(load_teams(data_dir))
    remaining = {node: set(neighbours) for node, neighbours in adjacency.items()}
    core_number = 0
    expected = []
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_number = max(core_number, len(remaining[node]))
        expected.append((node, core_number, len(adjacency[node])))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    assert_rows(queries.coinventor_core(spark, data_dir), expected)


def test_communities_are_connected_and_deterministic_with_high_modularity(
    spark, sample_dir, request
):
    adjacency = build_weighted_adjacency(load_teams(sample_dir))
    communities_df = queries.inventor_communities(spark, sample_dir)
    community_by_node = {
        row.inventor_id: row.community_id for row in communities_df.collect()
    }
    internal_edges = [
        (src, dst)
        for src in adjacency
        for dst in adjacency[src]
        if community_by_node[src] == community_by_node[dst]
    ]
    assert_rows(
        communities_df,
        expected_component_rows(internal_edges + [(node,) for node in adjacency]),
    )

    degree_sums = Counter(
        community_by_node[node] for node in adjacency for _ in adjacency[node]
    )
    assert (
        len(internal_edges) / degree_sums.total()
        - sum(
            (degree_sum / degree_sums.total()) ** 2
            for degree_sum in degree_sums.values()
        )
        >= 0.8
    )

    request.getfixturevalue("as_if_large")
    assert_rows(
        queries.inventor_communities(spark, sample_dir), communities_df.collect()
    )


def test_community_detection_splits_two_cliques_at_bridge_edge(spark, tmp_path):
    teams = ["abcde", "vwxyz", "ev", "m"]
    releases = [
        make_release(
            seq, team, inventors=[inventor(inventor_id) for inventor_id in team]
        )
        for seq, team in enumerate(teams)
    ]
    communities_df = queries.inventor_communities(
        spark, write_tables(tmp_path, patent_docs=releases)
    )
    assert_rows(communities_df, expected_component_rows(["abcde", "vwxyz", "m"]))


def test_assignee_name_groups(spark, data_dir):
    assignees_sql = "SELECT DISTINCT a.assignee_id, a.assignee_organization FROM (SELECT unnest(assignees) AS a FROM releases)"
    ids_by_name = defaultdict(list)
    for assignee_id, organization in select(
        data_dir, f"{assignees_sql} WHERE a.assignee_id IS NOT NULL"
    ):
        tokens = [
            word.lower()
            for word in regex.findall(r"[\p{L}\p{Nd}]+", organization or "")
        ]
        while tokens and tokens[-1] in (
            "inc",
            "llc",
            "ltd",
            "co",
            "corp",
            "corporation",
            "gmbh",
        ):
            tokens.pop()
        ids_by_name[tuple(tokens) or assignee_id].append(assignee_id)
    assert_rows(
        queries.assignee_name_groups(spark, data_dir),
        expected_component_rows(ids_by_name.values()),
    )


def test_invention_regions(spark, data_dir):
    inventor_locations = select(
        data_dir,
        r"""
        SELECT patent_number, i.inventor_location_id AS town,
               TRY_CAST(i.inventor_latitude AS DOUBLE) AS lat, TRY_CAST(i.inventor_longitude AS DOUBLE) AS lon
        FROM (SELECT patent_number, unnest(inventors) AS i FROM patents)
        WHERE town IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
          AND regexp_full_match(i.inventor_latitude || ' ' || i.inventor_longitude, '-?\d+(\.\d+)? -?\d+(\.\d+)?')""",
    )
    locations = {
        location_id: (lat, lon)
        for _, location_id, lat, lon in sorted(
            inventor_locations, key=lambda row: row[2:], reverse=True
        )
    }
    region_rows = expected_region_rows(locations)
    region_by_location = {
        location_id: region_id for location_id, region_id, _ in region_rows
    }
    patent_counts = Counter(
        region_id
        for _, region_id in {
            (patent_number, region_by_location[location_id])
            for patent_number, location_id, *_ in inventor_locations
        }
    )
    assert_rows(
        queries.invention_regions(spark, data_dir),
        [(*row, patent_counts[row[1]]) for row in region_rows],
    )


@pytest.mark.parametrize("max_comparisons", [20, 10_000])
def test_regions_are_exact_for_dense_clusters_near_distance_threshold(
    spark, max_comparisons
):
    rng, locations = random.Random(3), {}
    for cluster in range(24):
        latitude = cluster // 2 + cluster % 2 * 0.2625
        longitude = 180 - cluster // 2 % 2 * 50
        for member in range(15):
            jittered_longitude = (
                longitude + rng.uniform(-0.02, 0.02) + 180
            ) % 360 - 180
            locations[f"{cluster}-{member}"] = (
                latitude + rng.uniform(-0.022, 0.022),
                jittered_longitude,
            )
    expected = expected_region_rows(locations)
    assert {size for *_, size in expected} == {15, 30}

    locations_df = spark.createDataFrame(
        list(locations.items()),
        "node string, place struct<latitude double, longitude double>",
    )
    assert_rows(
        cluster_by_distance(
            locations_df.select("node", unit_vector(F.col("place")).alias("at")),
            25,
            max_comparisons,
        ),
        expected,
    )


def test_disambiguation_requires_matching_name_and_two_other_attributes(spark):
    def make_patent(seq, inventor_id, first_name, last_name, location_id, assignee_id):
        inventor_record = inventor(
            inventor_id,
            first_name=first_name,
            last_name=last_name,
            location_id=location_id,
        )
        return make_release(
            seq,
            f"p{seq}",
            inventors=[inventor_record, None],
            assignees=[assignee(assignee_id)],
        )

    # The inventors are fictional.
    releases_df = create_input_df(
        spark,
        "patent_docs",
        [
            make_patent(1, "i1", "Zoé", "Strøm", "t1", "a1"),
            make_patent(2, "i2", "ZOÉ K.", "Strom, Jr.", "t1", "a1"),
            make_patent(3, None, "Zoe", "Strom", "t1", "a1"),
            make_patent(4, "i4", "Zoe", "Strom", "t2", "a1"),
            make_patent(5, None, None, "Strom", "t1", "a1"),
            make_patent(6, "i2", "Other", "Name", None, None),
        ],
    )
    resolved_df = (
        people.disambiguate_inventors(releases_df)
        .filter("position = 0")
        .drop("position")
    )
    assert_rows(
        resolved_df,
        [
            ("p1", "i1", "i1", "kept"),
            ("p2", "i2", "i1", "merged"),
            ("p3", None, "i1", "placed"),
            ("p4", "i4", "i4", "kept"),
            ("p5", None, "mention p5#0", "unplaced"),
            ("p6", "i2", "i1", "merged"),
        ],
    )


def get_merged_ids(spark, *patents):
    """Return the inventor IDs merged into another ID, given each patent's (id, last name) pairs and assignee IDs.

    The inventors are fictional and all share one location.
    """
    releases = [
        make_release(
            seq,
            f"p{seq}",
            assignees=list(map(assignee, assignee_ids)),
            inventors=[
                inventor(
                    inventor_id, first_name="Kim", last_name=last_name, location_id="t"
                )
                for inventor_id, last_name in team
            ],
        )
        for seq, (team, assignee_ids) in enumerate(patents)
    ]
    resolved_df = people.disambiguate_inventors(
        create_input_df(spark, "patent_docs", releases)
    )
    return {
        row.inventor_id for row in resolved_df.filter("resolution = 'merged'").collect()
    }


def test_disambiguation_matches_on_any_coinventor_or_assignee(spark):
    assert get_merged_ids(
        spark,
        ([("i1", "Lee"), ("a1", "Aa"), ("m", "Mo"), ("z1", "Zy")], []),
        ([("i2", "Lee"), ("a2", "Ab"), ("m", "Mo"), ("z2", "Zz")], []),
        ([("j1", "Ott")], ["one", "shared"]),
        ([("j2", "Ott")], ["other", "shared"]),
    ) == {"i2", "j2"}


def test_same_name_inventors_with_conflicting_suffixes_or_shared_patent_are_not_merged(
    spark,
):
    name_variants = [
        ("sr", "Roe Sr."),
        ("sr", "Roe"),
        ("jr", "Roe, Jr."),
        ("jr", "Roe"),
        ("jr2", "Roe JR"),
    ]
    assert get_merged_ids(
        spark,
        *[([variant], ["a"]) for variant in name_variants],
        ([("k1", "Poe"), ("k2", "Poe")], ["a"]),
    ) == {"jr2"}


def test_match_keys_exclude_attributes_not_shared_by_same_name_inventors(
    spark, monkeypatch
):
    keyed_nodes = set()
    original_components_fn = people.components_by_shared_key

    def capture_keyed_nodes(keys_df):
        keyed_nodes.update(row.node for row in keys_df.collect())
        return original_components_fn(keys_df)

    monkeypatch.setattr(people, "components_by_shared_key", capture_keyed_nodes)
    teams = [
        (
            [(f"t{team}x{member}", f"Name{team}x{member}") for member in range(8)],
            ["a", "b"],
        )
        for team in range(10)
    ]
    assert get_merged_ids(
        spark, *teams, ([("i1", "Lee")], ["a"]), ([("i2", "Lee")], ["a"])
    ) == {"i2"}
    assert keyed_nodes == {"id i1", "id i2"}


def test_name_and_location_suffice_to_merge_only_in_locations_with_few_inventors(spark):
    # The inventors are fictional.
    inventor_locations = (
        [("Ek", "village")] * 2
        + [("Li", "city")] * 2
        + [(f"Other{i}", "city") for i in range(300)]
    )
    releases = [
        make_release(
            seq,
            f"p{seq}",
            inventors=[
                inventor(
                    f"i{seq}",
                    first_name="Ana",
                    last_name=last_name,
                    location_id=location_id,
                )
            ],
        )
        for seq, (last_name, location_id) in enumerate(inventor_locations)
    ]
    resolved_df = people.disambiguate_inventors(
        create_input_df(spark, "patent_docs", releases)
    )
    assert_rows(
        resolved_df.filter("resolution = 'merged'").select("inventor_id", "person_id"),
        [("i1", "i0")],
    )


def test_disambiguation_merges_split_ids(spark, sample_dir):
    id_suffix = F.pmod(F.xxhash64("patent_number"), F.lit(2)).cast("string")
    inventors_with_split_ids = F.transform(
        "inventors",
        lambda x: x.withField("inventor_id", F.concat(x["inventor_id"], id_suffix)),
    )
    resolved_df = people.disambiguate_inventors(
        read_releases(spark, sample_dir).withColumn(
            "inventors", inventors_with_split_ids
        )
    )
    person_by_inventor = dict(
        resolved_df.select("inventor_id", "person_id").dropna().collect()
    )

    original_ids = {inventor_id[:-1] for inventor_id in person_by_inventor}
    split_ids = [
        inventor_id
        for inventor_id in original_ids
        if f"{inventor_id}0" in person_by_inventor
        and f"{inventor_id}1" in person_by_inventor
    ]
    assert (
        sum(
            person_by_inventor[f"{inventor_id}0"]
            == person_by_inventor[f"{inventor_id}1"]
            for inventor_id in split_ids
        )
        / len(split_ids)
        >= 0.9
    )
    assert (
        len({person_id[:-1] for person_id in person_by_inventor.values()})
        / len(original_ids)
        >= 0.98
    )


def test_disambiguation_recovers_masked_ids(spark, sample_dir):
    releases_df = read_releases(spark, sample_dir)
    is_held_out = F.pmod(F.xxhash64("patent_number"), F.lit(10)) == 0
    inventors_without_ids = F.transform(
        "inventors", lambda x: x.withField("inventor_id", F.lit(None).cast("string"))
    )
    masked_df = releases_df.withColumn(
        "inventors",
        F.when(is_held_out, inventors_without_ids).otherwise(F.col("inventors")),
    )
    resolved_rows = people.disambiguate_inventors(masked_df).collect()

    true_ids = dict(
        select(
            sample_dir,
            "SELECT patent_number, [i.inventor_id FOR i IN inventors] FROM patents",
        )
    )
    person_by_inventor = {
        row.inventor_id: row.person_id
        for row in resolved_rows
        if row.inventor_id is not None
    }
    eval_pairs = [
        (row, true_ids[row.patent_number][row.position])
        for row in resolved_rows
        if row.inventor_id is None
    ]
    correct_count = sum(
        row.person_id == person_by_inventor.get(true_id) for row, true_id in eval_pairs
    )
    assert (
        correct_count
        / sum(
            row.resolution == "placed"
            for row, true_id in eval_pairs
            if true_id is not None
        )
        >= 0.97
    )
    assert (
        correct_count / sum(true_id in person_by_inventor for _, true_id in eval_pairs)
        >= 0.75
    )
