"""The clustering job: seeded starts, best kept, local-move refinement, text output.

Variants share one parameterised job:

* standard: ten one-hop starts, standard move rule, three sweeps;
* hub: the same with the hub move rule and a degree veto (50,000);
* pivot: ten true-pivot starts and the exact move rule (the documented method);
* auto: whichever the graph's size and skew call for, see :func:`config_for`.

Every finished step is saved under the output folder (see
:class:`~corrgraph.plans.state.JobState`); a stopped job rerun with the same
output folder resumes from the last finished start or sweep and produces the
same output. Run from the command line with
``python -m corrgraph.plans.clustering_job EDGES OUT [--variant hub] [--text]``.
"""

from __future__ import annotations

import argparse
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrgraph.operators.graph import canonical_edges, how_many, hub_vertices, placed_ends
from corrgraph.operators.pivot import pivot_starts, seeded_orders
from corrgraph.operators.refine import refine
from corrgraph.operators.seeding import DEFAULT_SEEDS, min_neighbor_starts, pick_best, score_starts, side_by_side
from corrgraph.operators.twins import TwinGraph
from corrgraph.plans.state import JobState
from corrgraph.plans.strategy import HUB_LIMIT, SPARSE_EDGES, choose_strategy
from corrgraph.session import cut_lineage, path_exists
from corrgraph.sources.edge_files import accepted_edges, file_verdicts, judged_lines, read_text_lines
from corrgraph.sources.tables import EDGE_SCHEMA
from corrgraph.sources.text import write_clustering


@dataclass(frozen=True)
class ClusterConfig:
    """Parameters of one clustering run."""

    seeds: tuple[int, ...] = DEFAULT_SEEDS
    start: str = "one_hop"
    rule: str = "standard"
    max_sweeps: int = 3
    max_degree: int | None = None
    max_rounds: int = 30


STANDARD = ClusterConfig()
HUB = ClusterConfig(rule="hub", max_degree=50_000)
PIVOT = ClusterConfig(start="pivot", rule="exact")
VARIANTS = {"standard": STANDARD, "hub": HUB, "pivot": PIVOT}


def config_for(edges: DataFrame, hub_limit: int = HUB_LIMIT, sparse_edges: int = SPARSE_EDGES) -> tuple[str, ClusterConfig]:
    """The strategy that suits the graph and its parameters.

    Heavy-tailed graphs get pivot starts in stratified order and the hub move rule, which
    leaves vertices above the limit in place. Others get the standard job, with fewer sweeps if sparse.
    """
    strategy, max_sweeps, max_degree = choose_strategy(edges, hub_limit, sparse_edges).first()
    if strategy == "heavy_tail":
        return strategy, ClusterConfig(start="stratified_pivot", rule="hub", max_sweeps=max_sweeps, max_degree=max_degree)
    return strategy, ClusterConfig(max_sweeps=max_sweeps)


@dataclass
class ClusterReport:
    """What the job reports: the kept seed, every start's cost and the refinement log."""

    assignment: DataFrame
    seed: int
    start_costs: list[dict] = field(default_factory=list)
    trace: list[dict] = field(default_factory=list)
    disagreements: int = 0
    output: str = ""


def _save_costs(state: JobState, edges: DataFrame, starts: DataFrame, seeds: list[int]) -> None:
    rows = score_starts(edges, starts, seeds).collect()
    state.save_json(
        "start_costs",
        [{"pos": r["pos"], "seed": r["seed"], "n_clusters": r["n_clusters"], "disagreements": r["disagreements"]} for r in rows],
    )


def _starts_one_hop(state: JobState, edges: DataFrame, ends: DataFrame, cfg: ClusterConfig, twins: TwinGraph | None) -> tuple[int, DataFrame, int, list[dict]]:
    seeds = list(cfg.seeds)
    if not state.done("starts"):
        if twins is None:
            state.save("starts", min_neighbor_starts(edges, seeds))
        else:
            state.save("starts", twins.with_members(min_neighbor_starts(edges, seeds, firsts=twins.first_members(seeds))))
    starts = state.load("starts")
    if not state.done("start_costs"):
        _save_costs(state, ends.where("given"), starts, seeds)
    costs = sorted(state.load_json("start_costs"), key=lambda r: r["pos"])
    pos, seed = pick_best([(r["pos"], r["seed"], r["disagreements"]) for r in costs])
    best = starts.select("vertex", F.col(f"c{pos}").alias("cluster"), *[c for c in starts.columns if c == "members"])
    return seed, best, costs[pos]["disagreements"], costs


def _starts_pivot(state: JobState, edges: DataFrame, ends: DataFrame, cfg: ClusterConfig) -> tuple[int, DataFrame, int, list[dict]]:
    seeds = list(cfg.seeds)
    if not state.done("pivot_starts"):
        orders = seeded_orders(edges, seeds, stratified=cfg.start == "stratified_pivot")
        state.save("pivot_starts", pivot_starts(edges, seeds, orders, cfg.max_rounds).assignment)
    starts = state.load("pivot_starts")
    if not state.done("start_costs"):
        _save_costs(state, ends.where("given"), cut_lineage(side_by_side(starts, seeds)), seeds)
    costs = sorted(state.load_json("start_costs"), key=lambda r: r["pos"])
    pos, seed = pick_best([(r["pos"], r["seed"], r["disagreements"]) for r in costs])
    best = starts.where(F.col("seed") == seed).select("vertex", "cluster")
    return seed, best, costs[pos]["disagreements"], costs


def free_folder(spark: SparkSession, path: str) -> str:
    """``path``, or a numbered sibling if an interrupted attempt left that folder behind."""
    output, attempt = path, 1
    while path_exists(spark, output):
        attempt += 1
        output = f"{path}-{attempt}"
    return output


def cluster_edges(
    spark: SparkSession, edges: DataFrame | TwinGraph, out_dir: str, cfg: ClusterConfig = STANDARD, single_file: bool = True
) -> ClusterReport:
    """Run the job on an edge DataFrame ``(src, dst)``, or on a graph in short form, and write to ``out_dir``.

    The short form, for dense graphs full of twins, takes one-hop starts and no degree limit; the result is the same.

    Writes ``<out_dir>/clustering`` (one text file of ``vertex,cluster``
    lines sorted as text, or sorted part files without ``single_file``; a numbered sibling if an interrupted attempt left
    that folder behind) and the report (JSON) under ``<out_dir>/_state``, and
    returns the final assignment read back from the saved state.
    """
    state = JobState(spark, out_dir)
    twins = edges if isinstance(edges, TwinGraph) else None
    if twins is not None:
        if cfg.start != "one_hop" or cfg.max_degree is not None:
            raise ValueError("a graph in short form takes one-hop starts and no degree limit")
        edges = twins.edges
    counts = [c for c in edges.columns if c == "rows"]
    ends = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"), *counts)
    rows, digest = edges.agg(how_many(edges, "rows"), F.sum(ends.cast("decimal(38,0)"))).first()
    state.check_params(asdict(cfg) | {"edges": [rows, str(digest)]})
    if not state.done("edges"):
        state.save("edges", canonical_edges(edges) if twins is None else edges)
    graph = state.load("edges")
    if twins is not None:
        if not state.done("twins"):
            state.save("twins", twins.twins)
        twins = TwinGraph(graph, state.load("twins"))

    ends = placed_ends(graph)
    if cfg.start != "one_hop":
        seed, start, start_cost, start_costs = _starts_pivot(state, graph, ends, cfg)
    else:
        seed, start, start_cost, start_costs = _starts_one_hop(state, graph, ends, cfg, twins)

    frozen = None
    if cfg.max_degree is not None:
        if not state.done("hubs"):
            state.save("hubs", hub_vertices(graph, cfg.max_degree))
        frozen = state.load("hubs").select("vertex")

    trace = state.load_json("trace") if state.done("trace") else [
        {"sweep": 0, "disagreements": start_cost, "accepted": True}
    ]
    kept = [t for t in trace if t["accepted"]]
    last_kept = kept[-1]["sweep"]
    current = state.load(f"sweep_{last_kept}") if last_kept > 0 else start
    finished = trace[-1]["accepted"] is False or trace[-1]["sweep"] >= cfg.max_sweeps
    if not finished:
        remaining = cfg.max_sweeps - trace[-1]["sweep"]
        offset = trace[-1]["sweep"]

        def saved(df: DataFrame, name: str) -> DataFrame:
            sweep = int(name.split("_")[-1]) + offset if name.startswith("sweep_") else None
            return state.save(f"sweep_{sweep}" if sweep is not None else f"refine_{name}", df)

        def log(sweep: int, rows: list) -> None:
            done = [{"sweep": offset + s, "disagreements": c, "accepted": a} for *_, s, c, a in rows[1:]]
            state.save_json("trace", trace + done)

        res = refine(
            graph,
            current,
            rule=cfg.rule,
            max_sweeps=remaining,
            frozen=frozen,
            start_cost={(): kept[-1]["disagreements"]},
            on_sweep=log,
            persist=saved,
            ends=ends,
        )
        for *_, sweep, cost, accepted in res.trace[1:]:
            trace.append({"sweep": offset + sweep, "disagreements": cost, "accepted": accepted})
        state.save_json("trace", trace)
        kept = [t for t in trace if t["accepted"]]
        last_kept = kept[-1]["sweep"]
        current = state.load(f"sweep_{last_kept}") if last_kept > 0 else start
    elif not state.done("trace"):
        state.save_json("trace", trace)

    ends.unpersist()
    final_cost = kept[-1]["disagreements"]
    if twins is not None:
        current = twins.for_each_vertex(current)
    if state.done("written"):
        output = state.load_json("written")["output"]
    else:
        output = free_folder(spark, f"{state.out_dir}/clustering")
        write_clustering(current, output, single_file)
        state.save_json("written", {"output": output})
    report = {
        "seed": seed,
        "start_costs": start_costs,
        "trace": trace,
        "disagreements": final_cost,
        "output": output,
    }
    state.save_json("report", report)
    return ClusterReport(current.select("vertex", "cluster"), seed, start_costs, trace, final_cost, output)


def accepted_text_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges of the files in ``(file, line_no, line)`` whose every line is an edge, and the verdict on each file."""
    judged = judged_lines(lines)
    verdicts = cut_lineage(file_verdicts(judged))
    return accepted_edges(judged, verdicts).select("src", "dst"), verdicts


def input_edges(spark: SparkSession, path: str, text: bool) -> DataFrame:
    """The edges of a Parquet table, or of text files; prints which text files are left out and why."""
    if not text:
        return spark.read.schema(EDGE_SCHEMA).parquet(path)
    edges, verdicts = accepted_text_edges(read_text_lines(spark, path))
    for v in verdicts.where("not accepted").orderBy("file").toLocalIterator():
        print(f"rejected {v['file']}: line {v['first_bad_line']}: {v['first_bad_reason']}")
    return edges


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Correlation clustering of an edge table or of text edge files")
    parser.add_argument("edges", help="Parquet edge table with columns src, dst, or text files of 'u,v' lines")
    parser.add_argument("out", help="output folder (shared storage); rerun to resume")
    parser.add_argument("--text", action="store_true", help="read text files; a file with a malformed line is left out and reported")
    parser.add_argument("--variant", choices=[*sorted(VARIANTS), "auto"], default="standard")
    parser.add_argument("--max-degree", type=int, default=None, help="hub limit")
    parser.add_argument("--max-sweeps", type=int, default=None)
    parser.add_argument("--parts", action="store_true", help="write sorted part files, in parallel, instead of one file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corrgraph-cluster").getOrCreate()
    edges = input_edges(spark, args.edges, args.text)
    if args.variant == "auto":
        strategy, cfg = config_for(edges, args.max_degree or HUB_LIMIT)
        print(f"strategy {strategy}")
    else:
        cfg = VARIANTS[args.variant]
        if args.max_degree is not None:
            cfg = replace(cfg, max_degree=args.max_degree)
    if args.max_sweeps is not None:
        cfg = replace(cfg, max_sweeps=args.max_sweeps)
    report = cluster_edges(spark, edges, args.out, cfg, single_file=not args.parts)
    print(f"seed {report.seed}; disagreements {report.disagreements}; written to {report.output}")
    for t in report.trace:
        print(f"sweep {t['sweep']}: {t['disagreements']} {'kept' if t['accepted'] else 'rejected'}")


if __name__ == "__main__":
    main()
