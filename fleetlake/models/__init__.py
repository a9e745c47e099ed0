"""Machine learning models trained on the data lake.

Each model builds its dataset from landed feeds with ``examples`` or ``build_examples``. ``fit`` trains
the model and saves it to a folder, and ``score`` loads and applies it, in the same run or a later one.
"""
