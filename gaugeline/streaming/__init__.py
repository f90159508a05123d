"""Streaming jobs. None uses a watermark, because corrections must be applied to readings of any age."""
