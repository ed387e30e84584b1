-- Each device's newest minute of streamed builds.
FROM {{stream_minute_build_health}}
QUALIFY window_end = max(window_end) OVER (PARTITION BY platform, hardware)
