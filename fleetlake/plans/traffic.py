"""Traffic and road network analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import TRAFFIC, VEHICLE
from fleetlake.operators import footprints, matching, roads, sketches, traffic
from fleetlake.operators.points import points, with_hops
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources.tables import landed
from fleetlake.workspace import materialize


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle count, mean speed and snapshot count per five-minute window and grid cell."""
    return traffic.compute_density(
        landed(spark, data_dir, VEHICLE), landed(spark, data_dir, TRAFFIC)
    )


def congestion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most congested grid cells for each hour of the day."""
    return traffic.congestion_ranking(landed(spark, data_dir, VEHICLE))


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that travel together."""
    return traffic.convoy_pairs(landed(spark, data_dir, VEHICLE))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells where vehicles are often stationary to identify depots, car parks and queues."""
    return traffic.stop_hotspots(landed(spark, data_dir, VEHICLE))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each grid cell to the destination over edges the fleet has driven."""
    return traffic.fastest_routes(landed(spark, data_dir, VEHICLE))


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Write a distinct-vehicle sketch per grid cell and day, and use the sketches to estimate each rollup level."""
    table = setup.lake(spark).table("vehicle_sketches")
    return sketches.estimate_active_vehicles(
        table.write(sketches.vehicle_sketches(landed(spark, data_dir, VEHICLE)))
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per grid cell and hour of the day."""
    return sketches.estimate_speed_percentiles(landed(spark, data_dir, VEHICLE))


def similar_route_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vehicle to another with near-identical route coverage, for pooling or substitution."""
    return footprints.find_similar_devices(landed(spark, data_dir, VEHICLE))


def road_network_inference(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Infer road centre lines and junctions from tracks, write them to the lake, and map-match every trip."""
    lake = setup.lake(spark)
    hops_df = materialize(with_hops(points(landed(spark, data_dir, VEHICLE))))
    network = roads.infer_network(hops_df)
    lake.table("road_junctions").write(network.junctions)
    return matching.snap_trips(hops_df, lake.table("road_edges").write(network.edges))


def road_speeds(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Profile speeds per road and hour of the day, first inferring the road network if the lake has none."""
    edges_table = setup.lake(spark).table("road_edges")
    if not edges_table.exists():
        return matching.road_speeds(road_network_inference(spark, data_dir, setup))
    hops_df = with_hops(points(landed(spark, data_dir, VEHICLE)))
    return matching.road_speeds(matching.snap_trips(hops_df, edges_table.read()))
