"""Column functions: Avro framing and codec, text normalisation, time, JSON rules."""
