"""Jobs that write data: the batch run, fact table publishing and incremental table updates."""
