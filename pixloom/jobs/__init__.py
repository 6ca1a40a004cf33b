"""End-to-end jobs over folders of image files."""
