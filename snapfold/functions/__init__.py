"""Column builders: title rules, ISO durations, numbers, quote text and times, dates, tag lists."""
