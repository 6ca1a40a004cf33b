"""The NumPy arithmetic that tasks apply to one image or one block of rows."""
