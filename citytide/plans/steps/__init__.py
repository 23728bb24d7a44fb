"""Steps of the three exports, exposed as standalone jobs for inspecting intermediate results."""
