import random
from itertools import pairwise

from tabwright.llm.components import connected_components
from tabwright.runtime import create_local_df
from tabwright.sources.storage import Workspace
from tests.llm.support import reference_connected_components
from tests.support import rows


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(-50, 50), 100)))
    max_id_hub_edges = [(300, leaf) for leaf in range(100, 300)]
    random_edges = [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)
    ]
    edges = (
        path_edges
        + max_id_hub_edges
        + random_edges
        + path_edges
        + [(800, 800), (None, 801)]
    )
    with Workspace(spark) as workspace:
        result = rows(
            connected_components(
                create_local_df(spark, edges, "x long, y long"), workspace
            )
        )
    expected = reference_connected_components(range(-50, 802), edges[:-1])
    assert sorted(result) == [
        (node, root) for node, root in expected.items() if node != root
    ]
