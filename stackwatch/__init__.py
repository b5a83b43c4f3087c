"""Hourly stack-emission analytics on Spark.

Readings of pollutant concentration and gas flow are averaged per device and
hour, turned into emission mass and reported per device, branch and factory.
"""
