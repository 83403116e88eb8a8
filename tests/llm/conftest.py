import os
import pathlib

# Python workers import the operators by name.
os.environ["PYTHONPATH"] = os.pathsep.join([str(pathlib.Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])
