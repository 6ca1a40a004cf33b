"""Default settings for the binary image classifier."""

SEED = 42

# Image file extensions (case-sensitive) and mappings from file names to class labels.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")
LABEL_PREFIXES = {"cat": 0}
OTHER_LABEL = 1
UNLABELLED = -1
CLASS_NAMES = {0: "cat", 1: "dog"}
OUTPUT_LABELS = {0: 0, 1: 1}

# Backbone input preprocessing: sizes in pixels and RGB normalization statistics.
SHORT_SIDE = 256
CROP_SIZE = 224
FLIP_PROBABILITY = 0.5
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)

# Train/validation split, batch sizes and the sample size for estimating class weights.
TRAIN_RATIO = 0.65
BATCH_SIZE = 64
SCORING_BATCH_SIZE = 512
WEIGHT_SAMPLE_SIZE = 10_000

# Data-parallel training: maximum concurrent workers, and local steps per worker before states are averaged.
WORKERS = 32
SYNC_BATCHES = 64

# Cosine learning-rate schedule.
NUM_EPOCHS = 100
LEARNING_RATE = 3e-3
T_MAX = 100
ETA_MIN = 1e-6

# Early stopping.
STOP_MODE = "max"
PATIENCE = 7
MIN_DELTA = 1e-4
