"""The warehouse build: from extracts to cleaned lines, dimensions, the fact table and a published star schema."""
