"""Jobs: lazy layers, runnable (spark, folder) jobs, warehouse build and
publication."""
