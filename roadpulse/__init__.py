"""roadpulse: road-traffic analytics on Spark.

Feeds from cameras, road sensors, a segment-flow service, a weather service and
an events calendar are parsed, cleaned and fused into congestion series; the
series feed forecasts and a router that answers whole tables of trip requests.
Every operator takes and returns DataFrames so that one job covers any number
of devices, nodes and requests.
"""

__version__ = "0.1.0"
